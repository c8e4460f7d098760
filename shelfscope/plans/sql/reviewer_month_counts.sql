-- Reviews per reviewer and month.
-- uses: dated_reviews
SELECT reviewerID AS reviewerId, reviewYear, reviewMonth, count(*) AS count
FROM dated_reviews
GROUP BY ALL
