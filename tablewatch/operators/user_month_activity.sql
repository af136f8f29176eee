-- Product activities and distinct products per month and user.
SELECT CAST(date_trunc('month', activity_timestamp) AS DATE) AS year_month, user_id,
       CAST(COUNT(*) AS BIGINT) AS total_activities,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_products
FROM activity_log
WHERE product_id IS NOT NULL
GROUP BY 1, 2
