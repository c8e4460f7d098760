-- The reviews of every requested category and brand.
-- uses: reviews_with_products
SELECT request_id, reviews_with_products.*
FROM reviews_with_products
JOIN (SELECT main_cat, brand, min(request_id) AS request_id FROM extract_requests GROUP BY ALL)
USING (main_cat, brand)
