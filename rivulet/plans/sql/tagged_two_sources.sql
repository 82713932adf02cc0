-- Readings and control messages as tagged strings.
SELECT seq, 'source1:' || coalesce(CAST(vc AS VARCHAR), 'null') AS message FROM water_readings
UNION ALL
SELECT seq, 'source2:' || coalesce(value, 'null') FROM control_messages
