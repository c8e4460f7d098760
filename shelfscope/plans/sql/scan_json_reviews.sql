-- The delivered review records before cleaning.
-- uses: review_records
SELECT * EXCLUDE (line_id, delivered_at, image) FROM review_records
