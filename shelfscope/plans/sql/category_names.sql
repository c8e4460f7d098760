-- Both readings of every category text in the dump or the deliveries.
-- uses: product_records
SELECT raw_cat,
       replace(CASE WHEN starts_with(raw_cat, '<img')
                    THEN regexp_extract(raw_cat, 'alt="([A-Za-z ]*)', 1)
                    ELSE raw_cat END, '&amp;', '&') AS main_cat,
       replace(CASE WHEN starts_with(raw_cat, '<img')
                    THEN regexp_extract(raw_cat, 'alt="([^"]*)', 1)
                    ELSE raw_cat END, '&amp;', '&') AS full_cat
FROM (SELECT main_cat AS raw_cat FROM raw_products UNION SELECT main_cat FROM product_records)
