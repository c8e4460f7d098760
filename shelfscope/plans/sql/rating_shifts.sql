-- The month from which each product's ratings differ most clearly from those before, if any.
-- uses: graded_reviews
WITH rated AS (
    SELECT asin, date_trunc('month', reviewTime)::DATE AS month, stars
    FROM graded_reviews
    WHERE stars IS NOT NULL
), splits AS (
    SELECT asin, shifted_in,
           count(*) FILTER (month < shifted_in) AS ratings_before,
           avg(stars) FILTER (month < shifted_in) AS rating_before,
           count(*) FILTER (month >= shifted_in) AS ratings_after,
           avg(stars) FILTER (month >= shifted_in) AS rating_after,
           var_pop(stars) AS variance
    FROM rated JOIN (SELECT DISTINCT asin, month AS shifted_in FROM rated) USING (asin)
    GROUP BY asin, shifted_in
)
SELECT * EXCLUDE (variance),
       (rating_after - rating_before) / sqrt(variance / ratings_before + variance / ratings_after)
           AS z_score
FROM splits
WHERE least(ratings_before, ratings_after) >= 10 AND variance > 1e-9 AND abs(z_score) >= 3
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY round(abs(z_score), 9) DESC, shifted_in) = 1
