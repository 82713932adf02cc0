-- Payments and receipts never matched: waiting at the end, or replaced by a later row of their side.
WITH u AS (
  SELECT 'order' AS side, seq, tx_id, event_time FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
  UNION ALL
  SELECT 'receipt', seq, tx_id, event_time FROM receipt_events WHERE tx_id IS NOT NULL AND tx_id <> ''),
a AS (SELECT *, lag(side) OVER w AS ps, lead(side) OVER w AS ns FROM u WINDOW w AS (PARTITION BY tx_id ORDER BY seq)),
c AS (SELECT *, sum(CASE WHEN ps IS NULL OR ps = side THEN 1 ELSE 0 END)
                OVER (PARTITION BY tx_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM a),
d AS (SELECT *, first_value(side) OVER (PARTITION BY tx_id, run ORDER BY seq) AS run_side FROM c)
SELECT side, seq, tx_id, event_time, CASE WHEN ns IS NULL THEN 'waiting' ELSE 'replaced' END AS status
FROM d WHERE side = run_side AND (ns IS NULL OR ns = side)
