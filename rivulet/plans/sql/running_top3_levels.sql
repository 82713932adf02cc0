-- The sensor's three highest levels so far, descending.
SELECT seq, id, list_slice(list_sort(list(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING), 'DESC'), 1, 3) AS top3
FROM water_readings WHERE vc IS NOT NULL
