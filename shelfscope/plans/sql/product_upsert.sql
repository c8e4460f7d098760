-- The catalog after each asin's latest delivered version has replaced its rows.
-- uses: clean_products, delivered_products
WITH latest AS (
    SELECT * EXCLUDE (delivered_at) FROM delivered_products WHERE asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY delivered_at DESC, line_id DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT asin, title, brand, nullif(main_cat, ''), price, NULL
FROM clean_products ANTI JOIN latest USING (asin)
