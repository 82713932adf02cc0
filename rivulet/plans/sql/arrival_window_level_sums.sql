-- Level sums per sensor and 5 s processing-time window.
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, epoch_us(arrived_at) - epoch_us(arrived_at) % 5000000 AS ws
      FROM water_readings WHERE vc IS NOT NULL)
GROUP BY id, ws
