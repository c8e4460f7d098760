-- Every delivered field and JSON type against the declared ones.
-- uses: line_fields
WITH typed AS (
    SELECT *,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(kind) END AS json_type,
           CASE WHEN source = 'products'
                THEN if(field IN ('asin', 'title', 'brand', 'main_cat', 'price'), 'string', NULL)
                WHEN field IN ('overall', 'unixReviewTime') THEN 'number'
                WHEN field = 'verified' THEN 'boolean'
                WHEN field IN ('asin', 'reviewText', 'reviewTime', 'reviewerID', 'reviewerName',
                               'summary', 'vote') THEN 'string' END AS declared
    FROM line_fields
)
SELECT source, field, json_type, count(*) AS line_count, min(delivered_at)::DATE AS first_seen,
       CASE WHEN declared IS NULL THEN 'extra'
            WHEN json_type IN (declared, 'null') THEN 'ok' ELSE 'mistyped' END AS status
FROM typed
GROUP BY source, field, json_type, declared
