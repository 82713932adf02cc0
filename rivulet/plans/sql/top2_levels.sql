-- Two highest levels per sensor, labelled.
SELECT id, vc AS first, CASE WHEN r = 1 THEN 'first' ELSE 'second' END AS top_n
FROM (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS r
      FROM water_readings WHERE vc IS NOT NULL)
WHERE r <= 2
