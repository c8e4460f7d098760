-- The review table that the delivered lines give.
-- uses: delivered_reviews
SELECT * EXCLUDE (line_id, delivered_at) FROM delivered_reviews
