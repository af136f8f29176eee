-- Distinct known users with product activity per month.
SELECT CAST(date_trunc('month', activity_timestamp) AS DATE) AS year_month,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS mau
FROM activity_log
WHERE product_id IS NOT NULL
GROUP BY 1
