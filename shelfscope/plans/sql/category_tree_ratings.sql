-- Products, reviews and ratings at or below every node of the category tree.
WITH paths AS (
    SELECT asin,
           [replace(trim(entry, ' '), '&amp;', '&') FOR entry IN category IF trim(entry, ' ') <> '']
               AS path
    FROM raw_products
    WHERE asin IS NOT NULL
), members AS (
    SELECT DISTINCT asin, depth::INTEGER AS depth, array_to_string(path[:depth], ' > ') AS node
    FROM (SELECT *, unnest(generate_series(1, len(path))) AS depth FROM paths)
)
SELECT depth, node, count(DISTINCT members.asin) AS products, count(raw_reviews.asin) AS reviews,
       avg(overall) FILTER (overall BETWEEN 1 AND 5) AS avg_rating
FROM members LEFT JOIN raw_reviews ON members.asin = raw_reviews.asin
GROUP BY ALL
