-- Whether each review of 2018 was found helpful.
-- uses: graded_reviews
SELECT asin, reviewerID, reviewTime, votes >= 2 AS helpful
FROM graded_reviews
WHERE reviewYear = 2018
