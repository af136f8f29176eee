-- Reporting sensor ids missing from the registry, with volume and time range.
SELECT sensor_id, CAST(COUNT(*) AS BIGINT) AS readings,
       MIN(measured_at) AS first_measured_at, MAX(measured_at) AS last_measured_at
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors)
GROUP BY sensor_id
