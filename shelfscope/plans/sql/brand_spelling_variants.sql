-- The brands that the catalog spells in several ways, each with its commonest spelling.
-- uses: clean_products, purchases
WITH spelled AS (
    SELECT brand, count(*) AS products,
           regexp_replace(lower(brand), '^\s*by\s|[^\pL\pN]', '', 'g') AS letters
    FROM clean_products
    WHERE main_cat <> ''
    GROUP BY brand
)
SELECT brand,
       first(brand) OVER (PARTITION BY letters ORDER BY products DESC, brand) AS usual_spelling,
       products, coalesce(reviews, 0) AS reviews
FROM spelled
LEFT JOIN (SELECT brand, count(*) AS reviews FROM purchases GROUP BY brand) USING (brand)
WHERE letters <> ''
QUALIFY count(*) OVER (PARTITION BY letters) > 1
