-- Each category text of the dump with its two readings and its number of rows.
-- uses: category_names
SELECT names.*, count(*) AS products
FROM category_names AS names JOIN raw_products ON raw_products.main_cat = raw_cat
GROUP BY ALL
