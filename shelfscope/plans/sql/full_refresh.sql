-- The number of rows in each output of a refresh.
-- uses: clean_products, dated_reviews, report_suite, device_family_extracts, brand_extract
-- uses: device_sentiment_summary
WITH written AS (
    SELECT 'products' AS name FROM clean_products
    UNION ALL SELECT 'reviews' FROM dated_reviews
    UNION ALL SELECT report FROM report_suite
    UNION ALL SELECT family FROM device_family_extracts
    UNION ALL SELECT 'brand_extract' FROM brand_extract
    UNION ALL SELECT 'device_sentiment_summary' FROM device_sentiment_summary
)
SELECT output, count(name) AS row_count
FROM unnest([
    'products', 'reviews', 'category_count', 'top_5_reviewers_trend', 'top_5_brands_per_category',
    'top_5_loyal_reviewers_by_category', 'top_10_most_spent_reviewers',
    'sales_per_category_year_month', 'top_5_brand_with_5_4_rating',
    'top_5_brand_with_1_2_3_rating', 'top_10_helpful_reviewers', 'echo', 'fire_tv_stick',
    'fire_tv', 'fire_tablets', 'security_cameras', 'tap', 'kindle', 'brand_extract',
    'device_sentiment_summary'
]) AS expected(output)
LEFT JOIN written ON name = output
GROUP BY output
