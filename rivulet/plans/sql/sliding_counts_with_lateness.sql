-- Firings of 6 s windows sliding by 2 s with 2 s delay and 2 s allowed lateness.
WITH w AS (SELECT seq, id, ts,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
           FROM water_readings),
x AS (SELECT seq, id, unnest([ts - ts % 2000 - 4000, ts - ts % 2000 - 2000, ts - ts % 2000]) AS ws, wm FROM w),
y AS (SELECT seq, id, ws, ws + 6000 AS we, wm FROM x),
t AS (SELECT *, (wm IS NULL OR wm < we - 1) AS on_time, (wm >= we - 1 AND wm < we + 1999) AS late FROM y),
o AS (SELECT id, ws, we, count(*) AS c FROM t WHERE on_time GROUP BY id, ws, we),
l AS (SELECT id, ws, we, row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS r FROM t WHERE late)
SELECT id, ws AS window_start, we AS window_end, CAST(1 AS INTEGER) AS firing, CAST(c AS BIGINT) AS row_count FROM o
UNION ALL
SELECT l.id, l.ws, l.we, CAST(l.r + CASE WHEN o.c IS NULL THEN 0 ELSE 1 END AS INTEGER),
       CAST(coalesce(o.c, 0) + l.r AS BIGINT)
FROM l LEFT JOIN o ON l.id = o.id AND l.ws = o.ws
