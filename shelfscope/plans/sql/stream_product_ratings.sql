-- Each product's rating from the latest delivered review of each of its reviewers.
-- uses: standing_reviews
SELECT asin, count(*) AS reviewers, count(*) FILTER (overall BETWEEN 1 AND 5) AS rated,
       avg(overall) FILTER (overall BETWEEN 1 AND 5) AS avg_rating
FROM standing_reviews
GROUP BY asin
