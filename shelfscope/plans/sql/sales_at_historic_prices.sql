-- Monthly category sales at the price of each review's day.
-- uses: purchases, product_price_history
SELECT main_cat, reviewYear, reviewMonth, count(*) AS count, count(period.price) AS repriced,
       sum(coalesce(period.price, purchases.price)::TEXT::DECIMAL(38, 12))::DOUBLE AS sales
FROM purchases
LEFT JOIN product_price_history AS period
       ON period.asin = purchases.asin
      AND reviewTime >= valid_from AND (reviewTime < valid_to OR valid_to IS NULL)
GROUP BY ALL
