-- Complete tumbling count windows of 3 rows per line.
SELECT line, CAST(n / 3 AS BIGINT) AS window_no, seq AS last_seq, CAST(3 AS BIGINT) AS total
FROM (SELECT line, seq, row_number() OVER (PARTITION BY line ORDER BY seq) AS n FROM text_lines)
WHERE n % 3 = 0
