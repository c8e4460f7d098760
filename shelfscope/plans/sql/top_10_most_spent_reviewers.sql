-- The ten reviewers whose reviewed products cost the most.
-- uses: purchases, reviewer_directory
WITH winners AS (
    SELECT reviewerID, sum(price::TEXT::DECIMAL(38, 12))::DOUBLE AS expenditure FROM purchases
    GROUP BY ALL ORDER BY expenditure DESC NULLS LAST, reviewerID NULLS LAST LIMIT 10
)
SELECT * FROM reviewer_directory JOIN winners USING (reviewerId)
