-- Mean product activities per (month, user) group; the NULL user is a group.
SELECT year_month, CAST(AVG(n) AS DOUBLE) AS avg_activities_per_user FROM (
  SELECT CAST(date_trunc('month', activity_timestamp) AS DATE) AS year_month, user_id, COUNT(*) AS n
  FROM activity_log WHERE product_id IS NOT NULL GROUP BY 1, 2)
GROUP BY year_month
