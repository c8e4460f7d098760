-- The reviews with a valid date.
-- uses: clean_reviews
SELECT * EXCLUDE (image) FROM clean_reviews WHERE reviewTime IS NOT NULL
