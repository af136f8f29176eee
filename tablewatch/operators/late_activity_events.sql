-- Activity rows that arrived more than a day after the event, or before it.
SELECT event_id, user_id, activity_timestamp, ingested_at,
       CAST(floor(date_diff('microsecond', activity_timestamp, ingested_at) / 1e6) AS BIGINT) AS delay_seconds,
       CAST(date_trunc('month', activity_timestamp) AS DATE) AS year_month
FROM activity_log
WHERE activity_timestamp IS NOT NULL
  AND (date_diff('microsecond', activity_timestamp, ingested_at) > 86400000000
       OR date_diff('microsecond', activity_timestamp, ingested_at) < 0)
