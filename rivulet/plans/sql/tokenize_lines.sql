-- One row per token of each line (split at single spaces, trailing empties dropped).
WITH t AS (SELECT seq, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                            ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines)
SELECT seq, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t
