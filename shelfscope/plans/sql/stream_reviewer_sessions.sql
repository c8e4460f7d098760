-- Each reviewer's runs of reviews that lie at most seven days apart.
-- uses: dated_reviews
WITH days AS (
    SELECT reviewerID, reviewTime, count(*) AS count,
           reviewTime - lag(reviewTime) OVER (PARTITION BY reviewerID ORDER BY reviewTime) AS gap
    FROM dated_reviews
    WHERE reviewerID IS NOT NULL
    GROUP BY reviewerID, reviewTime
), numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY reviewerID ORDER BY reviewTime) AS spell
    FROM days
)
SELECT reviewerID, min(reviewTime) AS first_date, max(reviewTime) AS last_date,
       sum(count)::BIGINT AS reviews
FROM numbered
GROUP BY reviewerID, spell
