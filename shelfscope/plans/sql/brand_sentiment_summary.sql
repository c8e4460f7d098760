-- The shares of the sentiments per category and brand in 2017 and 2018.
-- uses: purchases, text_scores
SELECT main_cat, brand, sentiment, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY main_cat, brand) AS share
FROM purchases JOIN text_scores ON reviewText IS NOT DISTINCT FROM text
WHERE reviewYear IN (2017, 2018)
GROUP BY main_cat, brand, sentiment
