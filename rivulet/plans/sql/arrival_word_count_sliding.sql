-- Word count per 6 s processing-time window sliding every 2 s.
WITH t AS (SELECT epoch_us(arrived_at) AS us, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                            ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines),
u AS (SELECT us - us % 2000000 AS b, unnest(toks) AS word FROM t),
v AS (SELECT unnest([b - 4000000, b - 2000000, b]) AS ws, word FROM u)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 6000000) AS window_end, word, count(*) AS count
FROM v GROUP BY ws, word
