-- The sentences that mention each aspect, per device family.
-- uses: device_family_extracts
WITH sentences AS (
    SELECT family, unnest(regexp_split_to_array(lower(reviewText), '[.!?\n]')) AS sentence
    FROM device_family_extracts
), words AS (
    SELECT sentence, unnest(regexp_extract_all(sentence, '\pL+')) AS word
    FROM (SELECT DISTINCT sentence FROM sentences)
), scores AS (
    SELECT sentence, coalesce(sum(weight), 0) AS score
    FROM words LEFT JOIN sentiment_lexicon USING (word)
    GROUP BY sentence
), aspects AS (
    SELECT DISTINCT sentence, aspect FROM words JOIN aspect_terms ON term = word
)
SELECT family, aspect, count(*) AS mentions, count(*) FILTER (score > 0) AS positive,
       count(*) FILTER (score < 0) AS negative, avg(score) AS avg_score
FROM sentences JOIN scores USING (sentence) JOIN aspects USING (sentence)
GROUP BY family, aspect
