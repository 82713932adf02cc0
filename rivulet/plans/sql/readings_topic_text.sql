-- Readings as comma-joined string messages.
SELECT id || ',' || CAST(ts AS VARCHAR) || ',' || coalesce(CAST(vc AS VARCHAR), '') AS value FROM water_readings
