-- The lexicon score and sentiment of every distinct review text, null included.
WITH texts AS (
    SELECT DISTINCT reviewText AS text FROM raw_reviews
), scores AS (
    SELECT text, sum(weight)::BIGINT AS total
    FROM (SELECT text, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM texts)
    JOIN sentiment_lexicon USING (word)
    GROUP BY text
)
SELECT text, coalesce(total, 0) AS score,
       CASE WHEN total > 0 THEN 'positive' WHEN total < 0 THEN 'negative' ELSE 'neutral' END
           AS sentiment
FROM texts LEFT JOIN scores USING (text)
