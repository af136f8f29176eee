-- Next-month retention percentage for every month with product activity.
WITH mau AS (
  SELECT DISTINCT CAST(date_trunc('month', activity_timestamp) AS DATE) AS year_month
  FROM activity_log WHERE product_id IS NOT NULL
), f AS (
  SELECT user_id, MIN(CAST(date_trunc('month', activity_timestamp) AS DATE)) AS fm
  FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id
), um AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', activity_timestamp) AS DATE) AS m
  FROM activity_log WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL
), c AS (
  SELECT f.fm, COUNT(*) AS n, COUNT(um.user_id) AS r
  FROM f LEFT JOIN um ON um.user_id = f.user_id AND um.m = CAST(f.fm + INTERVAL 1 MONTH AS DATE)
  GROUP BY f.fm
)
SELECT mau.year_month, CAST(COALESCE(100.0 * c.r / NULLIF(c.n, 0), 0) AS DOUBLE) AS retention_rate
FROM mau LEFT JOIN c ON c.fm = mau.year_month
