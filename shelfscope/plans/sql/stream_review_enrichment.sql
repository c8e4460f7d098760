-- Each delivered review with the current version of its product, else the catalog rows, else the
-- first version if that came within 90 days.
-- uses: delivered_reviews, delivered_products, clean_products
WITH offers AS (
    (SELECT review.line_id, 1 AS turn, 'current' AS status, version.line_id AS product_line_id,
            brand, main_cat, price
     FROM delivered_reviews AS review JOIN delivered_products AS version USING (asin)
     WHERE version.delivered_at <= review.delivered_at
     QUALIFY row_number() OVER (PARTITION BY review.line_id
                                ORDER BY version.delivered_at DESC, version.line_id DESC) = 1)
    UNION ALL
    SELECT line_id, 2, 'catalog', NULL, brand, nullif(main_cat, ''), price
    FROM delivered_reviews JOIN clean_products USING (asin)
    UNION ALL
    (SELECT review.line_id, 3, 'waited', version.line_id, brand, main_cat, price
     FROM delivered_reviews AS review JOIN delivered_products AS version USING (asin)
     WHERE version.delivered_at <= review.delivered_at + INTERVAL 2160 HOUR
     QUALIFY row_number() OVER (PARTITION BY review.line_id
                                ORDER BY version.delivered_at, version.line_id) = 1)
    UNION ALL
    SELECT line_id, 4, 'unmatched', NULL, NULL, NULL, NULL FROM delivered_reviews
)
SELECT line_id, asin, reviewTime, status, product_line_id, brand, main_cat, price
FROM delivered_reviews JOIN offers USING (line_id)
QUALIFY turn = min(turn) OVER (PARTITION BY line_id)
