-- All pairs of accounts with five products or more and a Jaccard similarity of at least 0.5.
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY reviewerID) AS size
    FROM (SELECT DISTINCT reviewerID, asin FROM raw_reviews WHERE asin IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.reviewerID AS reviewer_a, b.reviewerID AS reviewer_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM holdings AS a JOIN holdings AS b ON a.asin = b.asin AND a.reviewerID < b.reviewerID
GROUP BY a.reviewerID, b.reviewerID, a.size, b.size
HAVING similarity >= 0.5
