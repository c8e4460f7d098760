-- The reviews of each device family. Only fire_tv counts equal catalog rows once.
-- uses: device_products, dated_reviews
WITH tagged AS (
    SELECT asin, title, price, unnest(families) AS family FROM device_products
), members AS (
    SELECT * FROM tagged WHERE family <> 'fire_tv'
    UNION ALL
    SELECT DISTINCT * FROM tagged WHERE family = 'fire_tv'
)
SELECT family, dated_reviews.* FROM dated_reviews JOIN members USING (asin)
