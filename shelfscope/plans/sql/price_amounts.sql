-- Both readings of every price text in the dump or the deliveries.
-- uses: product_records
WITH texts AS (
    SELECT raw_price, removed, translate(coalesce(raw_price, ''), removed, '') AS bare
    FROM (SELECT price AS raw_price FROM raw_products UNION SELECT price FROM product_records),
         unnest(['$', '$,']) AS reading(removed)
), pieces AS (
    SELECT *, [nullif(regexp_extract(piece, '^[\s\v]*\+?([0-9]+\.?[0-9]*|\.[0-9]+)[\s\v]*$', 1), '')
               FOR piece IN string_split(bare, '-')] AS numbers
    FROM texts
), amounts AS (
    SELECT raw_price, removed,
           CASE WHEN bare = '' OR regexp_matches(bare, '[A-Za-z]') THEN 0
                WHEN len(numbers) = 1 THEN numbers[1]::DOUBLE
                ELSE round((TRY_CAST(numbers[1] AS DECIMAL(30, 12))
                            + TRY_CAST(numbers[2] AS DECIMAL(30, 12))) * 0.5, 2)::DOUBLE
           END AS amount
    FROM pieces
)
SELECT raw_price,
       max(amount) FILTER (removed = '$') AS price,
       max(amount) FILTER (removed = '$,') AS price_thousands
FROM amounts
GROUP BY raw_price
