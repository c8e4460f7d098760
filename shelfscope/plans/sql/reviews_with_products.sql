-- Every dated review with the columns of its product.
-- uses: purchases
SELECT * EXCLUDE (stars, band, votes) FROM purchases
