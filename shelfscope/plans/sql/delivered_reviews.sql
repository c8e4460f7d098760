-- The dated clean reviews that the delivered lines hold.
-- uses: review_records, review_dates
SELECT asin, overall, reviewText, day AS reviewTime, reviewerID, reviewerName, summary,
       unixReviewTime, verified, vote, reviewYear, reviewMonth, image, line_id, delivered_at
FROM review_records JOIN review_dates ON review_records.reviewTime = raw_time
