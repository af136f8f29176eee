-- Each month's top three products and viewer counts as parallel arrays in rank order.
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year_month ORDER BY unique_views DESC, product_id) AS rnk
  FROM (
    SELECT CAST(date_trunc('month', activity_timestamp) AS DATE) AS year_month, product_id,
           COUNT(DISTINCT user_id) AS unique_views
    FROM activity_log WHERE product_id IS NOT NULL AND activity_type = 'view_product'
    GROUP BY 1, 2)
)
SELECT year_month,
       LIST(product_id ORDER BY rnk) AS top_3_products,
       LIST(CAST(unique_views AS BIGINT) ORDER BY rnk) AS top_3_view_counts
FROM r WHERE rnk <= 3 GROUP BY year_month
