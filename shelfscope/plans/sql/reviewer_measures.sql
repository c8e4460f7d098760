-- The four measures by which reviewers are segmented.
SELECT reviewerID, count(*) AS reviews, avg(overall) AS avg_rating,
       count(*) FILTER (verified) / count(*) AS verified_share,
       avg(coalesce(length(reviewText), 0)) AS avg_length
FROM raw_reviews
WHERE reviewerID IS NOT NULL AND overall BETWEEN 1 AND 5
GROUP BY reviewerID
