-- The five most praised and the five most criticized brands in each category.
-- uses: purchases
SELECT main_cat, band,
       row_number() OVER (PARTITION BY main_cat, band ORDER BY count DESC, brand)::INTEGER AS place,
       brand, count
FROM (SELECT main_cat, band, brand, count(*) AS count FROM purchases GROUP BY ALL)
WHERE band IS NOT NULL
QUALIFY place <= 5
