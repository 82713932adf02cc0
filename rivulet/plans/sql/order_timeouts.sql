-- Creates with no next event of the order within 900 s.
SELECT order_id, create_seq, create_time, create_time + 900 AS timeout_at FROM (
  SELECT order_id, event_type, seq AS create_seq, event_time AS create_time, lead(event_time) OVER w AS next_time
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq))
WHERE event_type = 'create' AND (next_time IS NULL OR next_time - create_time >= 900)
