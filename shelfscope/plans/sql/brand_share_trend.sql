-- Each brand's yearly share and rank in its category.
-- uses: purchases
WITH yearly AS (
    SELECT main_cat, brand, reviewYear, count(*) AS reviews, coalesce(sum(price), 0) AS sales
    FROM purchases
    GROUP BY ALL
), shares AS (
    SELECT * EXCLUDE (sales), reviews / sum(reviews) OVER market AS review_share,
           sales / nullif(sum(sales) OVER market, 0) AS sales_share,
           rank() OVER (PARTITION BY main_cat, reviewYear ORDER BY reviews DESC) AS place
    FROM yearly
    WINDOW market AS (PARTITION BY main_cat, reviewYear)
)
SELECT *
FROM shares
LEFT JOIN (SELECT main_cat, brand, reviewYear + 1 AS reviewYear, review_share AS previous_share
           FROM shares) USING (main_cat, brand, reviewYear)
