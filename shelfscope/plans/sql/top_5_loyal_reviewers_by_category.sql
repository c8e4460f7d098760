-- The five reviewer and brand pairs with the most reviews in each category.
-- uses: purchases, reviewer_directory
WITH winners AS (
    SELECT * FROM (SELECT reviewerID, brand, main_cat, count(*) AS count FROM purchases GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY main_cat ORDER BY count DESC, reviewerID NULLS LAST, brand) <= 5
)
SELECT * FROM reviewer_directory JOIN winners USING (reviewerId)
