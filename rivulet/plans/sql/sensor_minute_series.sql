WITH kept AS (SELECT trim(lower(id), ' ') AS sensor, ts, vc, min(seq) AS seq FROM water_readings WHERE vc IS NOT NULL GROUP BY ALL),
span AS (SELECT sensor, unnest(range(min(ts) // 60000, max(ts) // 60000 + 1)) * 60000 AS minute_start FROM kept GROUP BY sensor),
counted AS (SELECT sensor, ts // 60000 * 60000 AS minute_start, count(*) AS readings, last(vc ORDER BY ts, seq) AS level FROM kept GROUP BY ALL)
SELECT sensor, minute_start, coalesce(readings, 0) AS readings,
       last_value(level IGNORE NULLS) OVER (PARTITION BY sensor ORDER BY minute_start) AS level
FROM span LEFT JOIN counted USING (sensor, minute_start)
