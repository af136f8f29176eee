-- Population z-score of reading for every slice row.
WITH s AS (SELECT * FROM sensor_readings WHERE updated_at >= TIMESTAMP '2024-12-25 00:00:00'),
m AS (SELECT AVG(CASE WHEN isnan(reading) THEN NULL ELSE reading END) AS mu,
             STDDEV_POP(CASE WHEN isnan(reading) THEN NULL ELSE reading END) AS sd FROM s)
SELECT s.*, CASE WHEN s.reading IS NULL OR isnan(s.reading) THEN NULL
                 WHEN m.sd = 0 THEN 0.0 ELSE (s.reading - m.mu) / m.sd END AS z_score
FROM s, m
