-- Creates directly followed by a payment less than 900 s later.
SELECT order_id, create_seq, pay_seq, create_time, pay_time, tx_id FROM (
  SELECT order_id, event_type, seq AS create_seq, event_time AS create_time,
         lead(seq) OVER w AS pay_seq, lead(event_time) OVER w AS pay_time,
         lead(event_type) OVER w AS next_type, lead(tx_id) OVER w AS tx_id
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq))
WHERE event_type = 'create' AND next_type = 'pay' AND pay_time - create_time < 900
