-- The four checks over the seven days before 2025-01-01.
WITH s AS (
  SELECT * FROM sensor_readings WHERE updated_at >= TIMESTAMP '2024-12-25 00:00:00'
), c AS (
  SELECT row_id, sensor_id, measured_at, updated_at,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(reading) THEN NULL ELSE reading END AS reading,
         CASE WHEN isnan(pressure_kpa) THEN NULL ELSE pressure_kpa END AS pressure_kpa,
         battery_pct, status, firmware, note
  FROM s
), m AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE sensor_id IS NULL) AS nulls,
         MIN(temperature) AS mn, MAX(temperature) AS mx,
         COUNT(*) FILTER (WHERE temperature < -50 OR temperature > 50) AS outside,
         AVG(reading) AS mean, STDDEV_POP(reading) AS sd
  FROM c
), o AS (
  SELECT COUNT(*) FILTER (WHERE abs(CASE WHEN m.sd = 0 THEN 0 ELSE (c.reading - m.mean) / m.sd END) > 3) AS outl
  FROM c, m WHERE c.reading IS NOT NULL
), d AS (
  SELECT COALESCE(SUM(k - 1), 0) AS dups FROM (
    SELECT COUNT(*) AS k FROM c
    GROUP BY row_id, sensor_id, measured_at, updated_at, temperature, humidity, reading,
             pressure_kpa, battery_pct, status, firmware, note)
)
SELECT 'null_values' AS check_name, CASE WHEN nulls > 0 THEN 'failed' ELSE 'passed' END AS status,
       CAST(nulls AS BIGINT) AS violations,
       CASE WHEN nulls > 0 THEN 'Found ' || nulls || ' null values' END AS message FROM m
UNION ALL
SELECT 'outliers_z_score', CASE WHEN outl > 0 THEN 'failed' ELSE 'passed' END, CAST(outl AS BIGINT),
       CASE WHEN outl > 0 THEN 'Found ' || outl || ' outliers' END FROM o
UNION ALL
SELECT 'value_range', CASE WHEN mn < -50 OR mx > 50 THEN 'failed' ELSE 'passed' END, CAST(outside AS BIGINT),
       CASE WHEN mn < -50 OR mx > 50
            THEN 'Values out of range: min=' || printf('%.2f', round(mn, 2)) || ', max=' || printf('%.2f', round(mx, 2)) END
FROM m
UNION ALL
SELECT 'duplicate_rows', CASE WHEN dups > 0 THEN 'failed' ELSE 'passed' END, CAST(dups AS BIGINT),
       CASE WHEN dups > 0 THEN 'Found ' || dups || ' duplicate rows' END FROM d
