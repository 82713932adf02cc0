-- First reading of each level per sensor.
SELECT id, vc, min(seq) AS seq, arg_min(ts, seq) AS ts FROM water_readings WHERE vc IS NOT NULL GROUP BY id, vc
