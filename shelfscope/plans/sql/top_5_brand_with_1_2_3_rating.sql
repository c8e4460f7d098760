-- The five category and brand pairs with the most low ratings.
-- uses: purchases
SELECT main_cat, brand, count(*) AS count FROM purchases WHERE band = 'low'
GROUP BY ALL ORDER BY count DESC, main_cat, brand LIMIT 5
