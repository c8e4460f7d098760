-- Reviews and ratings in the 90 days before each price change and in the 90 days from it on.
-- uses: product_price_history, graded_reviews
SELECT change.asin, valid_from AS changed_on, previous_price, price,
       count(*) FILTER (reviewTime < valid_from) AS reviews_before,
       avg(stars) FILTER (reviewTime < valid_from) AS rating_before,
       count(*) FILTER (reviewTime >= valid_from) AS reviews_after,
       avg(stars) FILTER (reviewTime >= valid_from) AS rating_after
FROM product_price_history AS change
LEFT JOIN graded_reviews AS review
       ON review.asin = change.asin AND reviewTime - valid_from BETWEEN -90 AND 89
WHERE previous_price IS NOT NULL
GROUP BY ALL
