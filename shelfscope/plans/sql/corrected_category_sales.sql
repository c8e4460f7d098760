-- Monthly sales with names and prices read in full and nothing counted twice.
-- uses: category_names, price_amounts, dated_reviews
WITH chosen AS (
    SELECT asin, full_cat, if(price_thousands > 0, price_thousands, NULL) AS amount
    FROM raw_products AS raw
    JOIN category_names ON raw.main_cat = raw_cat
    JOIN price_amounts ON raw.price IS NOT DISTINCT FROM raw_price
    WHERE brand <> '' AND full_cat <> ''
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY amount NULLS LAST, full_cat) = 1
)
SELECT full_cat AS main_cat, reviewYear, reviewMonth, count(*) AS count, count(amount) AS priced,
       coalesce(sum(amount::TEXT::DECIMAL(38, 12)), 0)::DOUBLE AS sales
FROM (SELECT DISTINCT asin, reviewerID, reviewTime, reviewYear, reviewMonth FROM dated_reviews)
JOIN chosen USING (asin)
GROUP BY ALL
