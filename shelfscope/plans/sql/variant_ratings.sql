-- The mean rating of each variant next to that of its product.
WITH rated AS (
    SELECT asin, overall, avg(overall) OVER (PARTITION BY asin) AS product_rating,
           list_distinct([
               {attribute: lower(trim(replace(entry.key, ':', ''), ' ')),
                variant: lower(trim(entry.value, ' '))}
               FOR entry IN map_entries(style)]) AS entries
    FROM raw_reviews
    WHERE asin IS NOT NULL AND overall BETWEEN 1 AND 5
)
SELECT asin, entry.attribute, entry.variant, count(*) AS reviews, avg(overall) AS avg_rating,
       product_rating
FROM (SELECT *, unnest(entries) AS entry FROM rated)
WHERE entry.attribute <> '' AND entry.variant <> ''
GROUP BY ALL
