-- Latest reading per sensor as compact JSON (a null level omitted).
SELECT id, '{"id":' || to_json(id) || ',"ts":' || CAST(r.ts AS VARCHAR)
       || CASE WHEN r.vc IS NULL THEN '' ELSE ',"vc":' || CAST(r.vc AS VARCHAR) END || '}' AS value
FROM (SELECT id, arg_max({'ts': ts, 'vc': vc}, seq) AS r FROM water_readings GROUP BY id)
