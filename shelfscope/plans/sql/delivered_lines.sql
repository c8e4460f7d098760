-- The lines of both deliveries.
SELECT 'products' AS source, line_id, delivered_at, line FROM product_lines
UNION ALL
SELECT 'reviews', line_id, delivered_at, line FROM review_lines
