-- Readings routed to main (level at most 5) or warning.
SELECT seq, id, ts, vc, CASE WHEN vc <= 5 THEN 'main' ELSE 'warning' END AS route
FROM water_readings WHERE vc IS NOT NULL
