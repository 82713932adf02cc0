-- Level sums per sensor and 2 s event-time window, bounds not returned.
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM water_readings GROUP BY id, ts - ts % 2000
