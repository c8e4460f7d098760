-- The latest delivered version of each reviewer's review of a product.
-- uses: delivered_reviews
SELECT * EXCLUDE (image, delivered_at)
FROM delivered_reviews
WHERE asin IS NOT NULL AND reviewerID IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asin, reviewerID ORDER BY delivered_at DESC, line_id DESC) = 1
