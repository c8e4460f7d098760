-- Verified purchases against other reviews, per category and year.
-- uses: purchases
SELECT main_cat, reviewYear, count(*) AS reviews,
       count(*) FILTER (verified) / count(*) AS verified_share,
       count(DISTINCT reviewerID) AS reviewers,
       count(DISTINCT reviewerID) FILTER (verified) AS verified_reviewers,
       avg(stars) FILTER (verified) AS verified_rating,
       avg(stars) FILTER (verified IS NOT TRUE) AS other_rating
FROM purchases
GROUP BY ALL
