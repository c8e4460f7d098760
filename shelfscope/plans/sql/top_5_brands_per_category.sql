-- The five most reviewed brands in each category, printed without line feeds.
-- uses: purchases
SELECT main_cat, replace(counts.brand, chr(10), '') AS brand, count
FROM (SELECT main_cat, brand, count(*) AS count FROM purchases GROUP BY ALL) AS counts
QUALIFY row_number() OVER (PARTITION BY main_cat ORDER BY count DESC, counts.brand) <= 5
