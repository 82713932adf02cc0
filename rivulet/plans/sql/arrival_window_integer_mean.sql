-- Truncated mean level per sensor and 10 s processing-time window.
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(sum(vc) // count(*) AS BIGINT) AS mean_vc
FROM (SELECT id, vc, epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000 AS ws
      FROM water_readings WHERE vc IS NOT NULL)
GROUP BY id, ws
