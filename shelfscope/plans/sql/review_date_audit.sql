-- How the date text of the reviews compares with their Unix time.
-- uses: clean_reviews
WITH stamped AS (
    SELECT reviewTime,
           CASE WHEN unixReviewTime BETWEEN 1 AND 9_999_999_999
                THEN make_timestamp(unixReviewTime * 1_000_000)
                WHEN unixReviewTime BETWEEN 10_000_000_000 AND 9_999_999_999_999
                THEN make_timestamp(unixReviewTime * 1_000) END::DATE AS stamp
    FROM clean_reviews
)
SELECT year(coalesce(reviewTime, stamp))::INTEGER AS reviewYear,
       CASE WHEN reviewTime IS NULL THEN if(stamp IS NULL, 'undatable', 'recoverable')
            WHEN stamp IS NULL THEN 'unconfirmed'
            WHEN stamp = reviewTime THEN 'confirmed'
            WHEN abs(stamp - reviewTime) = 1 THEN 'one_day_off'
            ELSE 'conflicting' END AS finding,
       count(*) AS reviews
FROM stamped
GROUP BY ALL
