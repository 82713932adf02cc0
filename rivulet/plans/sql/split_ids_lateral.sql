-- Each reading left-joined to its id parts; no part gives one row with a null word.
WITH t AS (SELECT seq, id, CASE WHEN id <> '' AND rtrim(id, '_') = '' THEN CAST([] AS VARCHAR[])
                                ELSE string_split(rtrim(id, '_'), '_') END AS parts FROM water_readings)
SELECT seq, id, unnest(parts) AS word FROM t WHERE len(parts) > 0
UNION ALL
SELECT seq, id, CAST(NULL AS VARCHAR) FROM t WHERE len(parts) = 0
