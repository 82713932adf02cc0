-- Watermark met on arrival with no tolerated disorder.
SELECT seq, id, ts, wm, coalesce(ts <= wm, false) AS behind
FROM (SELECT seq, id, ts,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
      FROM water_readings)
