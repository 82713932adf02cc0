-- Every 3rd row of a line: rows among its last 10.
SELECT line, CAST(n / 3 AS BIGINT) AS emission_no, seq AS last_seq, CAST(least(n, 10) AS BIGINT) AS total
FROM (SELECT line, seq, row_number() OVER (PARTITION BY line ORDER BY seq) AS n FROM text_lines)
WHERE n % 3 = 0
