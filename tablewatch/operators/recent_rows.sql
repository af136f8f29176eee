-- Rows updated since midnight seven days before 2025-01-01, no upper bound.
SELECT * FROM sensor_readings WHERE updated_at >= TIMESTAMP '2024-12-25 00:00:00'
