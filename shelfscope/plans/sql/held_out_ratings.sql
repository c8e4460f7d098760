-- The stars that each reviewer gave each product in 2018.
-- uses: graded_reviews
SELECT reviewerID, asin, avg(stars) AS actual
FROM graded_reviews
WHERE reviewYear = 2018 AND stars IS NOT NULL AND asin IS NOT NULL AND reviewerID IS NOT NULL
GROUP BY ALL
