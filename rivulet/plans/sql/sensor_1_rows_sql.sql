-- Readings of sensor_1 exactly.
SELECT seq, id, ts, vc FROM water_readings WHERE id = 'sensor_1'
