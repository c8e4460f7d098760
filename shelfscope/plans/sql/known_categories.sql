-- Each asin's least full category.
-- uses: category_names
SELECT asin, min(nullif(full_cat, '')) AS known_cat
FROM raw_products LEFT JOIN category_names ON raw_products.main_cat = raw_cat
WHERE asin IS NOT NULL
GROUP BY asin
