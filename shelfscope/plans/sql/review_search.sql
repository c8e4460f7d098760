-- For each aspect, the twenty reviews that match its terms best by BM25.
-- uses: dated_reviews
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, count(*) OVER () AS total,
           len(words) / avg(len(words)) OVER () AS relative_length
    FROM (SELECT DISTINCT asin, reviewerID, reviewTime, reviewText,
                 regexp_extract_all(lower(reviewText), '\pL+') AS words
          FROM dated_reviews)
    WHERE len(words) > 0
), postings AS (
    SELECT id, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT id, unnest(words) AS term FROM texts)
    GROUP BY id, term
), scores AS (
    SELECT aspect, asin, reviewerID, reviewTime, reviewText,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM postings JOIN (SELECT DISTINCT * FROM aspect_terms) USING (term) JOIN texts USING (id)
    GROUP BY ALL
)
SELECT aspect,
       (row_number() OVER (PARTITION BY aspect ORDER BY round(score, 6) DESC, reviewTime DESC,
                           asin, reviewerID, reviewText))::INTEGER AS place,
       * EXCLUDE (aspect)
FROM scores
QUALIFY place <= 20
