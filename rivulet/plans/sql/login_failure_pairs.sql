-- Adjacent failed logins of a user less than 2 s apart.
SELECT user_id, first_seq, second_seq, first_time, second_time FROM (
  SELECT user_id, event_type, seq AS first_seq, event_time AS first_time,
         lead(seq) OVER w AS second_seq, lead(event_time) OVER w AS second_time, lead(event_type) OVER w AS next_type
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq))
WHERE event_type = 'fail' AND next_type = 'fail' AND second_time - first_time < 2
