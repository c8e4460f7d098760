-- The five-column catalog.
-- uses: category_names, price_amounts
SELECT asin, title, brand, names.main_cat, amounts.price
FROM raw_products AS raw
JOIN category_names AS names ON raw.main_cat = raw_cat
JOIN price_amounts AS amounts ON raw.price IS NOT DISTINCT FROM raw_price
WHERE brand <> ''
