-- Every reading.
SELECT id, ts, vc FROM water_readings
