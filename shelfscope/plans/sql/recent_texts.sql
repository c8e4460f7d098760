-- The texts of 2017 and 2018, which the sentiment classifier scores.
-- uses: dated_reviews
SELECT asin, reviewerID, reviewTime, overall, reviewText
FROM dated_reviews
WHERE reviewYear IN (2017, 2018) AND reviewText IS NOT NULL
