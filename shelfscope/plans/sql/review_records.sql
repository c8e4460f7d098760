-- The declared fields and the photo links of every well-formed review line.
-- uses: json_objects, line_fields
SELECT line_id, delivered_at,
       max(value ->> '$') FILTER (field = 'asin') AS asin,
       max(TRY_CAST(value AS DOUBLE))
           FILTER (field = 'overall' AND kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS overall,
       max(value ->> '$') FILTER (field = 'reviewText') AS reviewText,
       max(value ->> '$') FILTER (field = 'reviewTime') AS reviewTime,
       max(value ->> '$') FILTER (field = 'reviewerID') AS reviewerID,
       max(value ->> '$') FILTER (field = 'reviewerName') AS reviewerName,
       max(value ->> '$') FILTER (field = 'summary') AS summary,
       max(TRY_CAST(value AS BIGINT))
           FILTER (field = 'unixReviewTime' AND kind IN ('BIGINT', 'UBIGINT')) AS unixReviewTime,
       max(TRY_CAST(value AS BOOLEAN)) FILTER (field = 'verified' AND kind = 'BOOLEAN') AS verified,
       max(value ->> '$') FILTER (field = 'vote') AS vote,
       max(value ->> '$[*]') FILTER (field = 'image' AND kind = 'ARRAY') AS image
FROM json_objects LEFT JOIN line_fields USING (source, line_id, delivered_at)
WHERE source = 'reviews'
GROUP BY line_id, delivered_at
