-- Listings, price, ratings and rank of every catalog product.
-- uses: clean_products, graded_reviews
WITH catalog AS (
    SELECT main_cat, asin, count(*) AS listings, count(DISTINCT (title, brand, price)) AS versions,
           min(price) FILTER (price > 0) AS min_price
    FROM clean_products
    WHERE main_cat <> '' AND asin IS NOT NULL
    GROUP BY ALL
), cards AS (
    SELECT catalog.*, count(reviewTime) AS reviews, max(reviewTime) AS last_date,
           avg(stars) AS avg_rating, median(stars) AS median_rating
    FROM catalog LEFT JOIN graded_reviews USING (asin)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY main_cat ORDER BY reviews DESC) AS place FROM cards
