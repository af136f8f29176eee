-- Values outside their column's inclusive limits.
WITH s AS (SELECT * FROM sensor_readings WHERE updated_at >= TIMESTAMP '2024-12-25 00:00:00'),
v AS (
  SELECT row_id, 'temperature' AS column_name, temperature AS value, -50.0 AS lower, 50.0 AS upper FROM s
  UNION ALL SELECT row_id, 'humidity', humidity, 0.0, 100.0 FROM s
  UNION ALL SELECT row_id, 'battery_pct', CAST(battery_pct AS DOUBLE), 0.0, 100.0 FROM s)
SELECT row_id, column_name, value, CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper
FROM v WHERE value IS NOT NULL AND NOT isnan(value) AND (value < lower OR value > upper)
