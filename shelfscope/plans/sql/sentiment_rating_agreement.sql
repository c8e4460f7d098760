-- The sentiments within each category's rating bands.
-- uses: purchases, text_scores
SELECT main_cat, coalesce(purchases.band, 'none') AS band, sentiment, count(*) AS count,
       avg(score) AS avg_score,
       count(*) / sum(count(*)) OVER (PARTITION BY main_cat, purchases.band) AS share
FROM purchases JOIN text_scores ON reviewText IS NOT DISTINCT FROM text
GROUP BY main_cat, purchases.band, sentiment
