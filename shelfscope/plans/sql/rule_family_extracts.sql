-- The reviews of the families that the title rules define.
-- uses: clean_products, dated_reviews
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asin, title, brand, main_cat, price) AS copy
    FROM clean_products
    WHERE main_cat <> ''
), members AS (
    SELECT family, asin, copy
    FROM numbered AS product
    JOIN family_rules AS rule
      ON contains(title, term)
     AND coalesce(rule.main_cat = product.main_cat, true)
     AND coalesce(rule.brand = product.brand, true)
    GROUP BY family, asin, title, product.brand, product.main_cat, price, copy
    HAVING bool_or(effect = 'include') AND NOT bool_or(effect = 'exclude')
)
SELECT family, dated_reviews.*
FROM dated_reviews JOIN members USING (asin)
WHERE copy = 1 OR family NOT IN (SELECT family FROM family_rules WHERE effect = 'exclude')
