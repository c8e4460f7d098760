-- Products, reviews and ratings per price quarter of each category.
-- uses: clean_products, graded_reviews
WITH banded AS (
    SELECT asin, main_cat, price,
           (1 + 4 * (rank() OVER (PARTITION BY main_cat ORDER BY price) - 1)
                // count(*) OVER (PARTITION BY main_cat))::INTEGER AS quarter
    FROM clean_products
    WHERE main_cat <> '' AND price > 0
), catalog AS (
    SELECT main_cat, quarter AS band, count(*) AS products, min(price) AS min_price,
           max(price) AS max_price
    FROM banded GROUP BY main_cat, quarter
), reviewed AS (
    SELECT main_cat, quarter AS band, count(reviewTime) AS reviews, avg(stars) AS avg_rating
    FROM banded LEFT JOIN graded_reviews USING (asin) GROUP BY main_cat, quarter
)
SELECT * FROM catalog JOIN reviewed USING (main_cat, band)
