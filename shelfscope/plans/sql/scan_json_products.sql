-- The delivered product records before cleaning.
-- uses: product_records
SELECT * EXCLUDE (line_id, delivered_at) FROM product_records
