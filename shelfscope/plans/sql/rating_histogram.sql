-- Reviews per category, brand and star rating.
-- uses: purchases
SELECT main_cat, brand, overall, count(*) AS count FROM purchases GROUP BY ALL
