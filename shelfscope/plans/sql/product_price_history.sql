-- Each product's periods of equal delivered price.
-- uses: delivered_products
WITH daily AS (
    SELECT asin, delivered_at::DATE AS valid_from, arg_max(price, (delivered_at, line_id)) AS price
    FROM delivered_products
    WHERE asin IS NOT NULL AND price > 0
    GROUP BY ALL
), compared AS (
    SELECT *, lag(price) OVER (PARTITION BY asin ORDER BY valid_from) AS previous_price FROM daily
)
SELECT asin, valid_from, lead(valid_from) OVER (PARTITION BY asin ORDER BY valid_from) AS valid_to,
       price, previous_price
FROM compared
WHERE price IS DISTINCT FROM previous_price
