-- Activity rows that name a product, projected to month, user, product and type.
SELECT CAST(date_trunc('month', activity_timestamp) AS DATE) AS year_month,
       user_id, product_id, activity_type
FROM activity_log
WHERE product_id IS NOT NULL
