-- The dated reviews with their valid stars, rating band and vote count.
-- uses: dated_reviews
SELECT *,
       CASE WHEN overall BETWEEN 1 AND 5 THEN overall END AS stars,
       CASE WHEN overall >= 4 AND NOT isnan(overall) THEN 'high'
            WHEN overall <= 3 THEN 'low' END AS band,
       CASE WHEN regexp_full_match(trim(replace(vote, ',', ''), ' '), '\d{1,9}')
            THEN replace(vote, ',', '')::BIGINT ELSE 0 END AS votes
FROM dated_reviews
