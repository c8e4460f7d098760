-- The day that every valid date text in the dump or the deliveries names.
-- uses: review_records
SELECT raw_time, day, year(day)::INTEGER AS reviewYear, month(day)::INTEGER AS reviewMonth
FROM (
    SELECT reviewTime AS raw_time, try_strptime(reviewTime, '%m %d, %Y')::DATE AS day
    FROM (SELECT reviewTime FROM raw_reviews UNION SELECT reviewTime FROM review_records)
    WHERE regexp_full_match(reviewTime, '\d\d? \d\d?, \d{4}')
)
WHERE year(day) >= 1
