-- The clean reviews of 2018.
-- uses: clean_reviews
SELECT * FROM clean_reviews WHERE reviewYear = 2018
