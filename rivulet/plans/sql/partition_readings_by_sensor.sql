-- Every reading unchanged.
SELECT seq, id, ts, vc, arrived_at FROM water_readings
