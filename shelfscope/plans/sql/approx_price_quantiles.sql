-- Nearest-rank percentiles of the known prices paid per category and year.
-- uses: purchases
SELECT main_cat, reviewYear, pct, len(prices) AS purchases,
       prices[(len(prices) * pct + 99) // 100] AS price
FROM (SELECT main_cat, reviewYear, list(price ORDER BY price) AS prices
      FROM purchases WHERE price > 0 GROUP BY ALL),
     unnest([10, 25, 50, 75, 90, 99]) AS wanted(pct)
