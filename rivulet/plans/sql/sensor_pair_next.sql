-- sensor_1 readings directly followed by a sensor_2 reading over all sensors.
SELECT first_seq, second_seq, first_ts, second_ts FROM (
  SELECT id, seq AS first_seq, lead(seq) OVER w AS second_seq, ts AS first_ts, lead(ts) OVER w AS second_ts,
         lead(id) OVER w AS next_id
  FROM water_readings WINDOW w AS (ORDER BY ts, seq))
WHERE id = 'sensor_1' AND next_id = 'sensor_2'
