-- Readings per sensor and 6 s event-time window sliding every 2 s.
SELECT id, ws AS window_start, ws + 6000 AS window_end, count(*) AS row_count
FROM (SELECT id, unnest([ts - ts % 2000 - 4000, ts - ts % 2000 - 2000, ts - ts % 2000]) AS ws FROM water_readings)
GROUP BY id, ws
