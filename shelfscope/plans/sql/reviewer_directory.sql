-- Every name that each reviewer has used.
-- uses: dated_reviews
SELECT DISTINCT reviewerID AS reviewerId, reviewerName FROM dated_reviews
