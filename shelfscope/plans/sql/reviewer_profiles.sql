-- One profile per reviewer.
-- uses: graded_reviews
WITH runs AS (
    SELECT reviewerID, month - row_number() OVER (PARTITION BY reviewerID ORDER BY month) AS run
    FROM (SELECT DISTINCT reviewerID, reviewYear * 12 + reviewMonth AS month FROM graded_reviews)
), streaks AS (
    SELECT reviewerID, max(months)::INTEGER AS longest_streak
    FROM (SELECT reviewerID, run, count(*) AS months FROM runs GROUP BY ALL)
    GROUP BY ALL
)
SELECT reviewerID, min(reviewerName) AS reviewerName, count(*) AS reviews,
       count(DISTINCT asin) AS products, min(reviewTime) AS first_date,
       max(reviewTime) AS last_date, avg(stars) AS avg_rating,
       count(*) FILTER (verified) / count(*) AS verified_share, sum(votes)::BIGINT AS votes,
       longest_streak
FROM graded_reviews JOIN streaks USING (reviewerID)
GROUP BY reviewerID, longest_streak
