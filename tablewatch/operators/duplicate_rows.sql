-- Groups of whole-row copies in the slice with their number of copies.
WITH s AS (SELECT * FROM sensor_readings WHERE updated_at >= TIMESTAMP '2024-12-25 00:00:00')
SELECT row_id, sensor_id, measured_at, updated_at,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(reading) THEN NULL ELSE reading END AS reading,
       CASE WHEN isnan(pressure_kpa) THEN NULL ELSE pressure_kpa END AS pressure_kpa,
       battery_pct, status, firmware, note, CAST(COUNT(*) AS BIGINT) AS copies
FROM s GROUP BY ALL HAVING COUNT(*) > 1
