-- Word count per 3 s processing-time window.
WITH t AS (SELECT epoch_us(arrived_at) AS us, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                            ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines),
u AS (SELECT us - us % 3000000 AS ws, unnest(toks) AS word FROM t)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end, word, count(*) AS count
FROM u GROUP BY ws, word
