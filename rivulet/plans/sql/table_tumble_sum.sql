-- Level sums per sensor and 5 s event-time window with timestamp bounds.
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, ts - ts % 5000 AS ws FROM water_readings) GROUP BY id, ws
