-- Slice rows holding any missing value, naming the missing columns in order.
WITH s AS (SELECT * FROM sensor_readings WHERE updated_at >= TIMESTAMP '2024-12-25 00:00:00'),
n AS (
  SELECT s.*, list_filter([
    CASE WHEN row_id IS NULL THEN 'row_id' END,
    CASE WHEN sensor_id IS NULL THEN 'sensor_id' END,
    CASE WHEN measured_at IS NULL THEN 'measured_at' END,
    CASE WHEN updated_at IS NULL THEN 'updated_at' END,
    CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'temperature' END,
    CASE WHEN humidity IS NULL OR isnan(humidity) THEN 'humidity' END,
    CASE WHEN reading IS NULL OR isnan(reading) THEN 'reading' END,
    CASE WHEN pressure_kpa IS NULL OR isnan(pressure_kpa) THEN 'pressure_kpa' END,
    CASE WHEN battery_pct IS NULL THEN 'battery_pct' END,
    CASE WHEN status IS NULL THEN 'status' END,
    CASE WHEN firmware IS NULL THEN 'firmware' END,
    CASE WHEN note IS NULL THEN 'note' END], lambda x: x IS NOT NULL) AS null_columns
  FROM s)
SELECT * FROM n WHERE len(null_columns) > 0
