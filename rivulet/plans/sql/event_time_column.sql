-- Readings with their ms event time as a timestamp.
SELECT seq, id, ts, vc, make_timestamp(ts * 1000) AS et FROM water_readings
