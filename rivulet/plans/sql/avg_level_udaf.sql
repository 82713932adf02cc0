-- Mean level per sensor.
SELECT id, CAST(sum(vc) AS DOUBLE) / count(vc) AS avg_vc FROM water_readings WHERE vc IS NOT NULL GROUP BY id
