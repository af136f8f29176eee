-- Readings measured after their sensor's registered retirement.
SELECT r.row_id, s.sensor_id, r.measured_at, s.retired_at
FROM sensor_readings r JOIN sensors s ON lower(trim(r.sensor_id, E' \t\n\r')) = s.sensor_id
WHERE s.retired_at IS NOT NULL AND r.measured_at > s.retired_at
