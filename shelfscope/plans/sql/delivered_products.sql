-- The clean products that the delivered lines hold.
-- uses: product_records, category_names, price_amounts
SELECT asin, title, brand, nullif(names.main_cat, '') AS main_cat, amounts.price,
       line_id, delivered_at
FROM product_records AS raw
JOIN category_names AS names ON raw.main_cat = raw_cat
JOIN price_amounts AS amounts ON raw.price IS NOT DISTINCT FROM raw_price
WHERE brand <> ''
