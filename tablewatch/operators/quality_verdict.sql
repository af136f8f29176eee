-- Overall verdict of the default run over the seven-day slice.
WITH s AS (SELECT * FROM sensor_readings WHERE updated_at >= TIMESTAMP '2024-12-25 00:00:00'),
c AS (SELECT row_id, sensor_id, measured_at, updated_at,
        CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
        CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
        CASE WHEN isnan(reading) THEN NULL ELSE reading END AS reading,
        CASE WHEN isnan(pressure_kpa) THEN NULL ELSE pressure_kpa END AS pressure_kpa,
        battery_pct, status, firmware, note FROM s),
m AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE sensor_id IS NULL) AS nulls,
             MIN(temperature) AS mn, MAX(temperature) AS mx, AVG(reading) AS mu, STDDEV_POP(reading) AS sd,
             COUNT(*) FILTER (WHERE isinf(reading)) AS infs,
             COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c)) AS dups FROM c),
o AS (SELECT COUNT(*) FILTER (WHERE abs(CASE WHEN m.sd = 0 THEN 0 ELSE (c.reading - m.mu) / m.sd END) > 3) AS outl
      FROM c, m WHERE c.reading IS NOT NULL),
f AS (
  SELECT list_sort(list_filter([
    CASE WHEN n = 0 OR infs > 0 OR dups > 0 THEN 'duplicate_rows' END,
    CASE WHEN n = 0 OR infs > 0 OR nulls > 0 THEN 'null_values' END,
    CASE WHEN n = 0 OR infs > 0 OR outl > 0 THEN 'outliers_z_score' END,
    CASE WHEN n = 0 OR infs > 0 OR mn < -50 OR mx > 50 THEN 'value_range' END], lambda x: x IS NOT NULL)) AS failed_checks
  FROM m, o)
SELECT len(failed_checks) = 0 AS passed, failed_checks FROM f
