-- Monthly category counts and sales over the tables with all deliveries merged in.
-- uses: review_upsert, product_upsert
SELECT main_cat, reviewYear, reviewMonth, count(*) AS count,
       sum(price::TEXT::DECIMAL(38, 12))::DOUBLE AS sales
FROM review_upsert JOIN product_upsert USING (asin)
WHERE main_cat IS NOT NULL
GROUP BY ALL
