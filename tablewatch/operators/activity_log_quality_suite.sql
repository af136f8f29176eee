-- Anonymous and repeated rows among the last seven days of arrivals.
WITH s AS (SELECT * FROM activity_log WHERE ingested_at >= TIMESTAMP '2024-12-25'),
m AS (SELECT COUNT(*) FILTER (WHERE user_id IS NULL) AS nulls,
             COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM s)) AS dups FROM s)
SELECT 'null_values' AS check_name, CASE WHEN nulls > 0 THEN 'failed' ELSE 'passed' END AS status,
       CAST(nulls AS BIGINT) AS violations, CASE WHEN nulls > 0 THEN 'Found ' || nulls || ' null values' END AS message
FROM m
UNION ALL
SELECT 'duplicate_rows', CASE WHEN dups > 0 THEN 'failed' ELSE 'passed' END, CAST(dups AS BIGINT),
       CASE WHEN dups > 0 THEN 'Found ' || dups || ' duplicate rows' END FROM m
