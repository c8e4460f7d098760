-- The reviews in every month of 2018, for the categories that had any before.
-- uses: category_count
SELECT main_cat, month::INTEGER AS reviewMonth,
       coalesce(sum(count) FILTER (reviewYear = 2018 AND counts.reviewMonth = month), 0)::BIGINT
           AS actual
FROM category_count AS counts, generate_series(1, 12) AS months(month)
GROUP BY main_cat, month
HAVING min(reviewYear) < 2018
