-- Distinct viewers per month and product, exact type match.
SELECT CAST(date_trunc('month', activity_timestamp) AS DATE) AS year_month, product_id,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS unique_views
FROM activity_log
WHERE product_id IS NOT NULL AND activity_type = 'view_product'
GROUP BY 1, 2
