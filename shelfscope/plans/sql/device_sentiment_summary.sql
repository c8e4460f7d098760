-- The shares of the sentiments per device family in 2017 and 2018.
-- uses: device_family_extracts, text_scores
SELECT family, sentiment, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY family) AS share
FROM device_family_extracts JOIN text_scores ON reviewText IS NOT DISTINCT FROM text
WHERE reviewYear IN (2017, 2018)
GROUP BY family, sentiment
