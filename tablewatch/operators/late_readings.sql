-- Readings written more than one hour after they were measured.
SELECT row_id, sensor_id, measured_at, updated_at,
       CAST(floor(date_diff('microsecond', measured_at, updated_at) / 1e6) AS BIGINT) AS delay_seconds
FROM sensor_readings
WHERE date_diff('microsecond', measured_at, updated_at) > 3600000000
