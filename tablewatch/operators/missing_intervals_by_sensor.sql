-- Each registered sensor's empty cadence buckets between its first and last reading.
WITH r AS (
  SELECT s.sensor_id, s.cadence_seconds AS cad,
         CAST(floor(epoch_us(r.measured_at) / (s.cadence_seconds * 1000000.0)) AS BIGINT) AS b
  FROM sensor_readings r JOIN sensors s ON r.sensor_id = s.sensor_id
  WHERE r.measured_at >= TIMESTAMP '2024-10-01' AND r.measured_at < TIMESTAMP '2025-01-01'
), span AS (SELECT sensor_id, cad, MIN(b) AS lo, MAX(b) AS hi FROM r GROUP BY ALL),
grid AS (SELECT sensor_id, cad, unnest(range(lo, hi + 1)) AS b FROM span)
SELECT sensor_id, make_timestamp(b * cad * 1000000) AS interval_start,
       make_timestamp((b + 1) * cad * 1000000) AS interval_end
FROM grid WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.sensor_id = grid.sensor_id AND r.b = grid.b)
