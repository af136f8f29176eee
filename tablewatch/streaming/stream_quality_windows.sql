-- Seven-day windows [d - 7 days, d) for each midnight d that hold a row, with statistics and verdicts.
WITH r AS (SELECT * FROM sensor_readings WHERE updated_at IS NOT NULL),
ends AS (
  SELECT DISTINCT CAST(date_trunc('day', updated_at) AS TIMESTAMP) + to_days(CAST(k AS INTEGER)) AS window_end
  FROM r CROSS JOIN range(1, 8) t(k)),
w AS (
  SELECT e.window_end - INTERVAL 7 DAY AS window_start, e.window_end,
         CAST(COUNT(*) AS BIGINT) AS row_count,
         CAST(COUNT(*) FILTER (WHERE r.sensor_id IS NULL) AS BIGINT) AS null_count,
         MIN(CASE WHEN isnan(r.temperature) THEN NULL ELSE r.temperature END) AS min_value,
         MAX(CASE WHEN isnan(r.temperature) THEN NULL ELSE r.temperature END) AS max_value,
         AVG(CASE WHEN isnan(r.reading) THEN NULL ELSE r.reading END) AS mean,
         STDDEV_POP(CASE WHEN isnan(r.reading) THEN NULL ELSE r.reading END) AS stddev
  FROM ends e JOIN r ON r.updated_at >= e.window_end - INTERVAL 7 DAY AND r.updated_at < e.window_end
  GROUP BY e.window_end)
SELECT window_start, window_end, row_count, null_count, min_value, max_value, mean, stddev,
       null_count = 0 AS nulls_passed,
       NOT COALESCE(min_value < -50 OR max_value > 50, false) AS range_passed,
       NOT EXISTS (
         SELECT 1 FROM r
         WHERE r.updated_at >= w.window_start AND r.updated_at < w.window_end
           AND r.reading IS NOT NULL AND NOT isnan(r.reading)
           AND abs(r.reading - w.mean) > 3 * w.stddev) AS outliers_passed
FROM w
