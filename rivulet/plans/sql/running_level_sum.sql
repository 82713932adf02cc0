-- Each reading with the sensor's level sum so far.
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_sum
FROM water_readings WHERE vc IS NOT NULL
