-- The twenty words that best set low-rated reviews apart in each device family.
-- uses: device_family_extracts
WITH counts AS (
    SELECT family, word, count(*) FILTER (overall <= 3) AS low_reviews,
           count(*) FILTER (overall >= 4 AND NOT isnan(overall)) AS high_reviews,
           (low_reviews + 1) / (high_reviews + 1) AS ratio
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(reviewText), '\pL+'))) AS word
          FROM device_family_extracts)
    GROUP BY family, word
)
SELECT family,
       row_number() OVER (PARTITION BY family ORDER BY ratio DESC, low_reviews DESC, word)::INTEGER
           AS place,
       word, low_reviews, high_reviews, ratio
FROM counts
WHERE low_reviews >= 3
QUALIFY place <= 20
