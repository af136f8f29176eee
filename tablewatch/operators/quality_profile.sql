-- The statistics record of the seven-day slice.
WITH s AS (SELECT * FROM sensor_readings WHERE updated_at >= TIMESTAMP '2024-12-25 00:00:00'),
c AS (
  SELECT row_id, sensor_id, measured_at, updated_at,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(reading) THEN NULL ELSE reading END AS reading,
         CASE WHEN isnan(pressure_kpa) THEN NULL ELSE pressure_kpa END AS pressure_kpa,
         battery_pct, status, firmware, note
  FROM s)
SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE sensor_id IS NULL) AS BIGINT) AS null_count,
       MIN(temperature) AS min_value, MAX(temperature) AS max_value,
       AVG(reading) AS mean, STDDEV_POP(reading) AS stddev,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c)) AS BIGINT) AS duplicate_count
FROM c
