-- Readings per sensor and 5 s event-time window.
SELECT id, ts - ts % 5000 AS window_start, ts - ts % 5000 + 5000 AS window_end, count(*) AS row_count
FROM water_readings GROUP BY 1, 2, 3
