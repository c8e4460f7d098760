-- Each asin's lowest known price.
-- uses: price_amounts
SELECT asin, min(price_thousands) FILTER (price_thousands > 0) AS known_price
FROM raw_products LEFT JOIN price_amounts ON raw_products.price = raw_price
WHERE asin IS NOT NULL
GROUP BY asin
