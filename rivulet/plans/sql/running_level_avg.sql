-- The sensor's mean level so far after every reading.
SELECT seq, id, CAST(sum(vc) OVER w AS DOUBLE) / count(vc) OVER w AS avg_vc
FROM water_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
