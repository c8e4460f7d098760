-- Every dated review with its score and sentiment.
-- uses: dated_reviews, text_scores
SELECT * EXCLUDE (text) FROM dated_reviews JOIN text_scores ON reviewText IS NOT DISTINCT FROM text
