-- Hourly buckets from 2024-10-01 to 2025-01-01 with no reading.
WITH g AS (
  SELECT generate_series AS interval_start
  FROM generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR))
SELECT interval_start, interval_start + INTERVAL 1 HOUR AS interval_end
FROM g
WHERE NOT EXISTS (SELECT 1 FROM sensor_readings r
                  WHERE r.measured_at >= g.interval_start AND r.measured_at < g.interval_start + INTERVAL 1 HOUR)
