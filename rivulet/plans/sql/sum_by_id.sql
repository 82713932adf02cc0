-- Total level per sensor.
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM water_readings GROUP BY id
