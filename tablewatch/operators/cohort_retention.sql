-- Cohort size and next-month returners per first month.
WITH f AS (
  SELECT user_id, MIN(CAST(date_trunc('month', activity_timestamp) AS DATE)) AS fm
  FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id
), um AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', activity_timestamp) AS DATE) AS m
  FROM activity_log WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL
)
SELECT f.fm AS year_month, CAST(COUNT(*) AS BIGINT) AS new_users,
       CAST(COUNT(um.user_id) AS BIGINT) AS returning_users
FROM f LEFT JOIN um ON um.user_id = f.user_id AND um.m = CAST(f.fm + INTERVAL 1 MONTH AS DATE)
GROUP BY f.fm
