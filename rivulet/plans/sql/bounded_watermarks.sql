-- Watermark met on arrival: largest earlier ts over all sensors, minus 2 s, minus 1 ms.
SELECT seq, id, ts, wm, coalesce(ts <= wm, false) AS behind
FROM (SELECT seq, id, ts,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
      FROM water_readings)
