-- Every create classified as paid, timeout or other.
SELECT order_id, create_seq,
       CASE WHEN next_time IS NULL OR next_time - create_time >= 900 THEN 'timeout'
            WHEN next_type = 'pay' THEN 'paid' ELSE 'other' END AS status
FROM (SELECT order_id, event_type, seq AS create_seq, event_time AS create_time,
             lead(event_time) OVER w AS next_time, lead(event_type) OVER w AS next_type
      FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq))
WHERE event_type = 'create'
