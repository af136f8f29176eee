-- Whether each known user was active in the month right after their first.
WITH f AS (
  SELECT user_id, MIN(CAST(date_trunc('month', activity_timestamp) AS DATE)) AS first_activity_month
  FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id
), um AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', activity_timestamp) AS DATE) AS m
  FROM activity_log WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL
)
SELECT f.user_id, f.first_activity_month,
       EXISTS (SELECT 1 FROM um WHERE um.user_id = f.user_id
               AND um.m = CAST(f.first_activity_month + INTERVAL 1 MONTH AS DATE)) AS returned
FROM f
