-- Each user's earliest activity month over the whole log.
SELECT user_id, MIN(CAST(date_trunc('month', activity_timestamp) AS DATE)) AS first_activity_month
FROM activity_log
GROUP BY user_id
