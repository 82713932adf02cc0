-- Consume-once matches of payments and receipts per transaction id, in arrival order.
-- A new run starts when a row repeats the previous row's side; inside a run the
-- sides alternate and every second row closes a match with the row before it.
WITH u AS (
  SELECT 'order' AS side, seq, tx_id, order_id, CAST(NULL AS VARCHAR) AS pay_channel, event_time
  FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
  UNION ALL
  SELECT 'receipt', seq, tx_id, CAST(NULL AS BIGINT), pay_channel, event_time
  FROM receipt_events WHERE tx_id IS NOT NULL AND tx_id <> ''),
a AS (SELECT *, lag(side) OVER w AS ps, lead(side) OVER w AS ns, lag(seq) OVER w AS pseq,
             lag(order_id) OVER w AS po, lag(pay_channel) OVER w AS pc, lag(event_time) OVER w AS pt
      FROM u WINDOW w AS (PARTITION BY tx_id ORDER BY seq)),
c AS (SELECT *, sum(CASE WHEN ps IS NULL OR ps = side THEN 1 ELSE 0 END)
                OVER (PARTITION BY tx_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM a),
d AS (SELECT *, first_value(side) OVER (PARTITION BY tx_id, run ORDER BY seq) AS run_side FROM c)
SELECT tx_id,
       CASE WHEN side = 'order' THEN order_id ELSE po END AS order_id,
       CASE WHEN side = 'order' THEN seq ELSE pseq END AS order_seq,
       CASE WHEN side = 'order' THEN event_time ELSE pt END AS order_time,
       CASE WHEN side = 'order' THEN pseq ELSE seq END AS receipt_seq,
       CASE WHEN side = 'order' THEN pc ELSE pay_channel END AS pay_channel,
       CASE WHEN side = 'order' THEN pt ELSE event_time END AS receipt_time
FROM d WHERE side <> run_side
