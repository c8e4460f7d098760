-- Reviews per category and month.
-- uses: purchases
SELECT main_cat, reviewYear, reviewMonth, count(*) AS count FROM purchases GROUP BY ALL
