-- Each price text of the dump with its two readings and its number of rows.
-- uses: price_amounts
SELECT amounts.*, count(*) AS products
FROM price_amounts AS amounts JOIN raw_products ON raw_products.price IS NOT DISTINCT FROM raw_price
GROUP BY ALL
