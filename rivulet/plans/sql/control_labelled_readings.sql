-- Each reading labelled by the latest earlier control message.
SELECT r.seq, r.id,
       CASE WHEN c.value = '1' THEN 'config_1' WHEN c.value = '2' THEN 'config_2' ELSE 'config_other' END AS config
FROM water_readings r ASOF LEFT JOIN control_messages c ON r.seq > c.seq
