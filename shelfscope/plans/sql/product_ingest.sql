-- The product table that the delivered lines give.
-- uses: delivered_products
SELECT * EXCLUDE (line_id, delivered_at) FROM delivered_products
