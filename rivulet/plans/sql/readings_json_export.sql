-- Compact JSON of id, ts, vc per reading (null vc omitted).
SELECT '{"id":' || to_json(id) || ',"ts":' || CAST(ts AS VARCHAR)
       || CASE WHEN vc IS NULL THEN '' ELSE ',"vc":' || CAST(vc AS VARCHAR) END || '}' AS json
FROM water_readings
