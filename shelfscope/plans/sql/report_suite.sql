-- The lines of the nine dashboard reports.
-- uses: category_count, top_5_reviewers_trend, top_5_brands_per_category
-- uses: top_5_loyal_reviewers_by_category, top_10_most_spent_reviewers
-- uses: sales_per_category_year_month, top_5_brand_with_5_4_rating
-- uses: top_5_brand_with_1_2_3_rating, top_10_helpful_reviewers
SELECT report, main_cat, brand, reviewerId, reviewerName, reviewYear, reviewMonth,
       coalesce(count, sales, expenditure, votes) AS value
FROM (
    SELECT 'category_count' AS report, * FROM category_count
    UNION ALL BY NAME
    SELECT 'top_5_reviewers_trend' AS report, * FROM top_5_reviewers_trend
    UNION ALL BY NAME
    SELECT 'top_5_brands_per_category' AS report, * FROM top_5_brands_per_category
    UNION ALL BY NAME
    SELECT 'top_5_loyal_reviewers_by_category' AS report, * FROM top_5_loyal_reviewers_by_category
    UNION ALL BY NAME
    SELECT 'top_10_most_spent_reviewers' AS report, * FROM top_10_most_spent_reviewers
    UNION ALL BY NAME
    SELECT 'sales_per_category_year_month' AS report, * FROM sales_per_category_year_month
    UNION ALL BY NAME
    SELECT 'top_5_brand_with_5_4_rating' AS report, * FROM top_5_brand_with_5_4_rating
    UNION ALL BY NAME
    SELECT 'top_5_brand_with_1_2_3_rating' AS report, * FROM top_5_brand_with_1_2_3_rating
    UNION ALL BY NAME
    SELECT 'top_10_helpful_reviewers' AS report, * FROM top_10_helpful_reviewers
)
