-- Every reading unchanged.
SELECT seq, id, ts, vc FROM water_readings
