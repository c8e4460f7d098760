-- The ten reviewers with the most helpful votes.
-- uses: dated_reviews, reviewer_directory
WITH winners AS (
    SELECT reviewerID,
           sum(TRY_CAST(regexp_extract(vote, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+))[\s\v]*$', 1)
                        AS DECIMAL(38, 12)))::DOUBLE AS votes
    FROM dated_reviews
    GROUP BY ALL ORDER BY votes DESC NULLS LAST, reviewerID NULLS LAST LIMIT 10
)
SELECT * FROM reviewer_directory JOIN winners USING (reviewerId)
