-- The declared fields of every well-formed product line.
-- uses: json_objects, line_fields
SELECT line_id, delivered_at,
       max(value ->> '$') FILTER (field = 'asin') AS asin,
       max(value ->> '$') FILTER (field = 'title') AS title,
       max(value ->> '$') FILTER (field = 'brand') AS brand,
       max(value ->> '$') FILTER (field = 'main_cat') AS main_cat,
       max(value ->> '$') FILTER (field = 'price') AS price
FROM json_objects LEFT JOIN line_fields USING (source, line_id, delivered_at)
WHERE source = 'products'
GROUP BY line_id, delivered_at
