-- Consecutive sensor_1 readings in event-time order.
SELECT * FROM (
  SELECT seq AS first_seq, lead(seq) OVER w AS second_seq, ts AS first_ts, lead(ts) OVER w AS second_ts,
         vc AS first_vc, lead(vc) OVER w AS second_vc
  FROM water_readings WHERE id = 'sensor_1' WINDOW w AS (ORDER BY ts, seq))
WHERE second_seq IS NOT NULL
