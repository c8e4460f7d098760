-- The review of every distinct delivered line.
-- uses: delivered_reviews
SELECT * EXCLUDE (image, line_id, delivered_at)
FROM delivered_reviews
WHERE line_id IN (SELECT min(line_id) FROM review_lines GROUP BY line)
