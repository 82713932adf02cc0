-- Readings per sensor session with a 5 s event-time gap.
WITH o AS (SELECT id, ts, seq, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS pts FROM water_readings),
s AS (SELECT id, ts, sum(CASE WHEN pts IS NULL OR ts - pts > 5000 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT id, min(ts) AS session_start, max(ts) + 5000 AS session_end, count(*) AS row_count
FROM s GROUP BY id, sn
