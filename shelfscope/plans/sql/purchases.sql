-- The graded reviews, once for every categorized catalog row of their asin.
-- uses: graded_reviews, clean_products
SELECT * FROM graded_reviews JOIN clean_products USING (asin) WHERE main_cat <> ''
