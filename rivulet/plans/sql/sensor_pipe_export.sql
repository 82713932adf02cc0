-- sensor_1 readings as pipe-delimited lines.
SELECT id || '|' || CAST(ts AS VARCHAR) || '|' || coalesce(CAST(vc AS VARCHAR), '') AS line
FROM water_readings WHERE id = 'sensor_1'
