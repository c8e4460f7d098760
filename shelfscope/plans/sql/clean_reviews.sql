-- All reviews with their parsed date, year and month.
-- uses: review_dates
SELECT asin, overall, reviewText, day AS reviewTime, reviewerID, reviewerName, summary,
       unixReviewTime, verified, vote, reviewYear, reviewMonth, image
FROM raw_reviews LEFT JOIN review_dates ON raw_reviews.reviewTime = raw_time
