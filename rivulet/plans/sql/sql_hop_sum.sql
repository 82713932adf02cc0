-- Level sums per sensor over 4 s event-time windows sliding every 2 s, bounds not returned.
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, unnest([ts - ts % 2000 - 2000, ts - ts % 2000]) AS ws FROM water_readings)
GROUP BY id, ws
