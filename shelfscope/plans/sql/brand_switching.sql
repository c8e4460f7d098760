-- Moves between the brands of a reviewer's consecutive review days in a category.
-- uses: purchases
WITH choices AS (
    SELECT DISTINCT reviewerID, main_cat, brand,
           dense_rank() OVER (PARTITION BY reviewerID, main_cat ORDER BY reviewTime) AS visit
    FROM purchases
)
SELECT main_cat, from_brand, brand AS to_brand, count(*) AS moves,
       count(DISTINCT reviewerID) AS reviewers,
       count(*) / sum(count(*)) OVER (PARTITION BY main_cat, from_brand) AS share
FROM choices
JOIN (SELECT reviewerID, main_cat, brand AS from_brand, visit + 1 AS visit FROM choices)
USING (reviewerID, main_cat, visit)
GROUP BY main_cat, from_brand, brand
