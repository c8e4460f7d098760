-- Gap-free monthly series per category, with trailing totals and year-over-year growth.
-- uses: purchases
WITH monthly AS (
    SELECT main_cat, make_date(reviewYear, reviewMonth, 1) AS month_start, count(*) AS count,
           sum(price::TEXT::DECIMAL(38, 12)) AS sales
    FROM purchases
    GROUP BY ALL
), calendar AS (
    SELECT main_cat,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM monthly),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly
    GROUP BY main_cat
)
SELECT main_cat, month_start, coalesce(count, 0) AS reviews,
       coalesce(sum(count) OVER last_twelve, 0)::BIGINT AS trailing_reviews,
       coalesce(sum(sales) OVER last_twelve, 0)::DOUBLE AS trailing_sales,
       coalesce(count, 0) / lag(count, 12) OVER (PARTITION BY main_cat ORDER BY month_start) - 1
           AS growth
FROM calendar LEFT JOIN monthly USING (main_cat, month_start)
WINDOW last_twelve AS (PARTITION BY main_cat ORDER BY month_start ROWS 11 PRECEDING)
