-- Per reporting sensor and day of measurement: rows, rows a full day holds at the registered cadence,
-- their ratio, and rows with missing values, out-of-range temperatures and fault status.
WITH d AS (
  SELECT sensor_id, CAST(measured_at AS DATE) AS day,
         CAST(COUNT(*) AS BIGINT) AS rows,
         CAST(COUNT(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)
                                  OR reading IS NULL OR isnan(reading)) AS BIGINT) AS missing_values,
         CAST(COUNT(*) FILTER (WHERE NOT isnan(temperature) AND (temperature < -50 OR temperature > 50)) AS BIGINT)
           AS out_of_range,
         CAST(COUNT(*) FILTER (WHERE lower(trim(status)) = 'fault') AS BIGINT) AS faults
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
  GROUP BY ALL)
SELECT d.sensor_id, d.day, d.rows, CAST(floor(86400 / s.cadence_seconds) AS BIGINT) AS expected,
       d.rows / floor(86400 / s.cadence_seconds) AS completeness,
       d.missing_values, d.out_of_range, d.faults
FROM d LEFT JOIN sensors s ON s.sensor_id = d.sensor_id
