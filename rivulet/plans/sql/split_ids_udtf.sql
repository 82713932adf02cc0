-- One row per underscore-separated part of each id (trailing empty parts dropped).
WITH t AS (SELECT seq, id, CASE WHEN id <> '' AND rtrim(id, '_') = '' THEN CAST([] AS VARCHAR[])
                                ELSE string_split(rtrim(id, '_'), '_') END AS parts FROM water_readings)
SELECT seq, id, unnest(parts) AS word FROM t
