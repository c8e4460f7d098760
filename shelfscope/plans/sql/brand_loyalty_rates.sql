-- Each brand's reviewers and those who come back for another of its products.
-- uses: purchases
WITH customers AS (
    SELECT main_cat, brand, count(DISTINCT asin) AS products,
           count(*) OVER (PARTITION BY reviewerID, main_cat) AS brands
    FROM purchases
    WHERE reviewerID IS NOT NULL
    GROUP BY reviewerID, main_cat, brand
)
SELECT main_cat, brand, count(*) AS reviewers, count(*) FILTER (products > 1) AS repeat_reviewers,
       count(*) FILTER (products > 1 AND brands = 1) AS exclusive_reviewers,
       repeat_reviewers / reviewers AS repeat_rate
FROM customers
GROUP BY main_cat, brand
