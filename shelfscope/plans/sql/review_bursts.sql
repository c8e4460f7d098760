-- Days on which a product has at least five reviewers and ten times its recent daily mean.
-- uses: graded_reviews
WITH daily AS (
    SELECT asin, reviewTime AS review_date, count(DISTINCT reviewerID) AS reviewers,
           avg(stars) AS avg_rating, count(*) FILTER (verified) / count(*) AS verified_share
    FROM graded_reviews
    WHERE asin IS NOT NULL AND reviewerID IS NOT NULL
    GROUP BY ALL
)
SELECT asin, review_date, reviewers,
       coalesce(sum(reviewers) OVER (
           PARTITION BY asin ORDER BY review_date
           RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)::BIGINT
           AS prior_reviewers,
       avg_rating, verified_share
FROM daily
QUALIFY reviewers >= 5 AND 3 * reviewers >= prior_reviewers
