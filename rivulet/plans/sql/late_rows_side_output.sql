-- Readings rejected by all three sliding windows (6 s every 2 s, 2 s delay, 2 s lateness).
WITH w AS (SELECT seq, id, ts, vc,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
           FROM water_readings)
SELECT seq, id, ts, vc, wm FROM w WHERE wm >= (ts - ts % 2000) + 6000 + 1999
