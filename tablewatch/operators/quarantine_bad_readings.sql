-- Every reading with the reasons it is rejected.
SELECT *, list_filter([
  CASE WHEN sensor_id IS NULL THEN 'missing_sensor_id' END,
  CASE WHEN measured_at IS NULL THEN 'missing_measured_at' END,
  CASE WHEN updated_at IS NULL THEN 'missing_updated_at' END,
  CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND (temperature < -50 OR temperature > 50)
       THEN 'temperature_out_of_range' END,
  CASE WHEN isinf(temperature) OR isinf(humidity) OR isinf(reading) OR isinf(pressure_kpa) THEN 'infinite_value' END,
  CASE WHEN measured_at > updated_at + INTERVAL 1 HOUR THEN 'future_measurement' END], lambda x: x IS NOT NULL) AS reasons
FROM sensor_readings
