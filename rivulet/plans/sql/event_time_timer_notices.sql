-- 'set' rows and one 'fired' row per distinct (sensor, ts + 5 s).
SELECT 'set' AS kind, seq, id, ts AS at FROM water_readings
UNION ALL
SELECT DISTINCT 'fired', CAST(NULL AS BIGINT), id, ts + 5000 FROM water_readings
