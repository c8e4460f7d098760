-- The reviews that the join with the catalog loses or multiplies, by year and cause.
-- uses: clean_reviews, clean_products
WITH catalog AS (
    SELECT asin, count(*) AS listings FROM clean_products WHERE main_cat <> '' GROUP BY asin
)
SELECT reviewYear,
       CASE WHEN reviewTime IS NULL THEN 'undated'
            WHEN asin IS NULL THEN 'no_asin'
            WHEN listings = 1 THEN 'single'
            WHEN listings > 1 THEN 'multiplied'
            WHEN is_listed THEN 'filtered'
            ELSE 'unlisted' END AS outcome,
       count(*) AS reviews, count(DISTINCT asin) AS products,
       coalesce(sum(listings) FILTER (reviewTime IS NOT NULL), 0)::BIGINT AS joined_rows
FROM clean_reviews
LEFT JOIN catalog USING (asin)
LEFT JOIN (SELECT DISTINCT asin, true AS is_listed FROM raw_products) USING (asin)
GROUP BY ALL
