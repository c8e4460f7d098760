-- Monthly review counts of the five most active reviewers, under each of their names.
-- uses: reviewer_month_counts, reviewer_directory
WITH winners AS (
    SELECT reviewerId FROM reviewer_month_counts
    GROUP BY reviewerId ORDER BY sum(count) DESC, reviewerId NULLS LAST LIMIT 5
)
SELECT reviewerId, reviewYear, reviewMonth, count, reviewerName
FROM winners
JOIN reviewer_month_counts USING (reviewerId)
JOIN reviewer_directory USING (reviewerId)
