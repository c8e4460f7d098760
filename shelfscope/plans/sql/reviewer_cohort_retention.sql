-- How many of each month's new reviewers are active in later months.
-- uses: dated_reviews
WITH cohorts AS (
    SELECT reviewerID, date_trunc('month', min(reviewTime))::DATE AS cohort
    FROM dated_reviews
    WHERE reviewerID IS NOT NULL
    GROUP BY reviewerID
)
SELECT cohort, datediff('month', cohort, reviewTime)::INTEGER AS months_since,
       count(DISTINCT reviewerID) AS reviewers, cohort_size,
       count(DISTINCT reviewerID) / cohort_size AS retention
FROM dated_reviews
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM cohorts) USING (reviewerID)
GROUP BY cohort, months_since, cohort_size
