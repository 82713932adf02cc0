-- Cumulative level per sensor in event-time order; equal times share a value.
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS BIGINT) AS cum_sum
FROM water_readings
