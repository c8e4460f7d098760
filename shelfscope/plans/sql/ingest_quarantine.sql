-- The delivered lines that ingest drops, with the reason.
-- uses: delivered_products, delivered_reviews
SELECT 'products' AS source, line_id,
       CASE WHEN record.delivered_at IS NULL THEN 'malformed'
            WHEN main_cat IS NULL THEN 'no_category' ELSE 'no_brand' END AS reason,
       line
FROM product_lines LEFT JOIN product_records AS record USING (line_id)
WHERE line_id NOT IN (SELECT line_id FROM delivered_products)
UNION ALL
SELECT 'reviews', line_id, if(record.delivered_at IS NULL, 'malformed', 'no_date'), line
FROM review_lines LEFT JOIN review_records AS record USING (line_id)
WHERE line_id NOT IN (SELECT line_id FROM delivered_reviews)
