-- The reviews after the latest delivered versions have replaced the stored ones.
-- uses: dated_reviews, standing_reviews
SELECT * FROM standing_reviews
UNION ALL
SELECT *, NULL FROM dated_reviews ANTI JOIN standing_reviews USING (asin, reviewerID)
