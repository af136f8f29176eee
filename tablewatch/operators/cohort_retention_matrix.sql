-- Share of each cohort active 1 to 12 months after its first month.
WITH um AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', activity_timestamp) AS DATE) AS m
  FROM activity_log WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL
), f AS (SELECT user_id, MIN(m) AS c FROM um GROUP BY user_id),
sz AS (SELECT c, COUNT(*) AS n FROM f GROUP BY c),
lm AS (SELECT MAX(CAST(date_trunc('month', activity_timestamp) AS DATE)) AS l FROM activity_log),
g AS (SELECT c, n, k FROM sz, range(1, 13) t(k), lm WHERE c + to_months(CAST(k AS INTEGER)) <= l),
act AS (
  SELECT f.c, CAST(datediff('month', f.c, um.m) AS INTEGER) AS k, COUNT(*) AS a
  FROM f JOIN um USING (user_id) GROUP BY 1, 2
)
SELECT g.c AS year_month, CAST(g.k AS INTEGER) AS months_after, CAST(g.n AS BIGINT) AS cohort_size,
       CAST(COALESCE(act.a, 0) AS BIGINT) AS active_users,
       CAST(100.0 * COALESCE(act.a, 0) / g.n AS DOUBLE) AS rate
FROM g LEFT JOIN act ON act.c = g.c AND act.k = g.k
