-- Values of any numeric measurement column whose population z-score exceeds 3.
WITH s AS (SELECT * FROM sensor_readings WHERE updated_at >= TIMESTAMP '2024-12-25 00:00:00'),
v AS (
  SELECT row_id, 'temperature' AS column_name, temperature AS value FROM s
  UNION ALL SELECT row_id, 'humidity', humidity FROM s
  UNION ALL SELECT row_id, 'reading', reading FROM s
  UNION ALL SELECT row_id, 'pressure_kpa', pressure_kpa FROM s
  UNION ALL SELECT row_id, 'battery_pct', CAST(battery_pct AS DOUBLE) FROM s
), f AS (SELECT * FROM v WHERE value IS NOT NULL AND isfinite(value)),
m AS (SELECT column_name, AVG(value) AS mu, STDDEV_POP(value) AS sd FROM f GROUP BY column_name),
z AS (SELECT f.row_id, f.column_name, f.value,
             CASE WHEN m.sd = 0 THEN 0.0 ELSE (f.value - m.mu) / m.sd END AS z_score
      FROM f JOIN m USING (column_name))
SELECT * FROM z WHERE abs(z_score) > 3
