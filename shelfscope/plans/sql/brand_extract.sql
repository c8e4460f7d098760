-- The reviews of one category and brand.
-- uses: reviews_with_products
SELECT * FROM reviews_with_products WHERE main_cat = 'All Electronics' AND brand = 'Voltrembe'
