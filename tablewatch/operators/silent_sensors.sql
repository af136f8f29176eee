-- In-service registered sensors silent in the seven days before 2025-01-01.
WITH r AS (SELECT lower(trim(sensor_id, E' \t\n\r')) AS sid, updated_at FROM sensor_readings)
SELECT s.sensor_id, s.site, s.kind,
       (SELECT MAX(updated_at) FROM r WHERE r.sid = s.sensor_id AND r.updated_at < TIMESTAMP '2024-12-25') AS last_updated_at
FROM sensors s
WHERE s.installed_at < TIMESTAMP '2025-01-01'
  AND (s.retired_at IS NULL OR s.retired_at > TIMESTAMP '2024-12-25')
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.sid = s.sensor_id AND r.updated_at >= TIMESTAMP '2024-12-25')
