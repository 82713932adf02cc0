-- Echo rows and one notice per distinct (sensor, processing time + 1 s).
WITH r AS (SELECT seq, id, epoch_us(arrived_at) // 1000 AS pt FROM water_readings)
SELECT 'row' AS kind, seq, id, make_timestamp(pt * 1000) AS at FROM r
UNION ALL
SELECT DISTINCT 'notice', CAST(NULL AS BIGINT), id, make_timestamp((pt + 1000) * 1000) FROM r
