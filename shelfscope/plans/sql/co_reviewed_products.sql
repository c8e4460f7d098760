-- Each product's five partners with the most people who reviewed both within 30 days.
-- uses: dated_reviews
WITH pairs AS (
    SELECT own.asin, other.asin AS other_asin, count(DISTINCT reviewerID) AS reviewers
    FROM dated_reviews AS own JOIN dated_reviews AS other USING (reviewerID)
    WHERE own.asin <> other.asin AND abs(own.reviewTime - other.reviewTime) <= 30
    GROUP BY ALL
)
SELECT asin,
       row_number() OVER (PARTITION BY asin ORDER BY reviewers DESC, other_asin)::INTEGER AS place,
       other_asin, reviewers
FROM pairs
WHERE reviewers >= 2
QUALIFY place <= 5
