WITH receipts AS (
  SELECT order_id, first(r.event_time ORDER BY r.event_time, r.seq) AS receipt_at,
         first(pay_channel ORDER BY r.event_time, r.seq) AS pay_channel
  FROM order_events o JOIN receipt_events r USING (tx_id) WHERE event_type = 'pay' AND tx_id != '' GROUP BY order_id)
SELECT order_id, min(event_time) FILTER (event_type = 'create') AS created_at,
       min(event_time) FILTER (event_type = 'pay') AS paid_at, min(event_time) FILTER (event_type = 'cancel') AS cancelled_at,
       last(event_type ORDER BY event_time, seq) AS last_event, any_value(receipt_at) AS receipt_at,
       any_value(pay_channel) AS pay_channel
FROM order_events LEFT JOIN receipts USING (order_id) GROUP BY order_id
