-- Totals for every filter on category, brand and year.
-- uses: purchases
SELECT main_cat, brand, reviewYear, count(*) AS reviews, count(DISTINCT reviewerID) AS reviewers,
       sum(price::TEXT::DECIMAL(38, 12))::DOUBLE AS sales, avg(stars) AS avg_rating
FROM purchases
GROUP BY CUBE (main_cat, brand, reviewYear)
HAVING count(*) > 0
