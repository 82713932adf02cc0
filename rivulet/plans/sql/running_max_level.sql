-- Running maximum level per sensor with the ts of its first reading.
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS vc
FROM water_readings WHERE vc IS NOT NULL
