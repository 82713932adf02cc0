-- Per word, sessions of occurrences at most 3 s apart.
WITH t AS (SELECT seq, epoch_us(arrived_at) AS us, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                            ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines),
u AS (SELECT seq, us, generate_subscripts(toks, 1) AS pos, unnest(toks) AS word FROM t),
p AS (SELECT *, lag(us) OVER (PARTITION BY word ORDER BY us, seq, pos) AS pus FROM u),
s AS (SELECT *, sum(CASE WHEN pus IS NULL OR us - pus > 3000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY word ORDER BY us, seq, pos ROWS UNBOUNDED PRECEDING) AS sn FROM p)
SELECT word, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 3000000) AS session_end, count(*) AS count
FROM s GROUP BY word, sn
