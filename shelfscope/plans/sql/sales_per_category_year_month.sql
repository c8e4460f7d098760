-- Estimated sales per category and month.
-- uses: purchases
SELECT main_cat, reviewYear, reviewMonth, sum(price::TEXT::DECIMAL(38, 12))::DOUBLE AS sales
FROM purchases
GROUP BY ALL
