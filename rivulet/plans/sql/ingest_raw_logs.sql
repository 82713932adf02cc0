-- Status of every distinct raw line: short, bad_number or ok.
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, source, line FROM raw_log_lines),
f AS (SELECT file_name, line_no, source,
             CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, ','), ',') END AS x FROM d),
n AS (SELECT *, len(x) AS k,
             CASE source WHEN 'sensor' THEN 3 WHEN 'login' THEN 4 WHEN 'order' THEN 4 WHEN 'receipt' THEN 3
                         WHEN 'behavior' THEN 5 WHEN 'ad_click' THEN 5 WHEN 'marketing' THEN 4 END AS need
      FROM f),
v AS (SELECT *, CASE source
        WHEN 'sensor' THEN regexp_full_match(x[2], '[+-]?[0-9]+') AND TRY_CAST(x[2] AS BIGINT) IS NOT NULL
                       AND regexp_full_match(x[3], '[+-]?[0-9]+') AND TRY_CAST(x[3] AS INTEGER) IS NOT NULL
        WHEN 'login' THEN regexp_full_match(x[1], '[+-]?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
                      AND regexp_full_match(x[4], '[+-]?[0-9]+') AND TRY_CAST(x[4] AS BIGINT) IS NOT NULL
        WHEN 'order' THEN regexp_full_match(x[1], '[+-]?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
                      AND regexp_full_match(x[4], '[+-]?[0-9]+') AND TRY_CAST(x[4] AS BIGINT) IS NOT NULL
        WHEN 'receipt' THEN regexp_full_match(x[3], '[+-]?[0-9]+') AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL
        WHEN 'behavior' THEN regexp_full_match(x[1], '[+-]?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
                         AND regexp_full_match(x[2], '[+-]?[0-9]+') AND TRY_CAST(x[2] AS BIGINT) IS NOT NULL
                         AND regexp_full_match(x[3], '[+-]?[0-9]+') AND TRY_CAST(x[3] AS INTEGER) IS NOT NULL
                         AND regexp_full_match(x[5], '[+-]?[0-9]+') AND TRY_CAST(x[5] AS BIGINT) IS NOT NULL
        WHEN 'ad_click' THEN regexp_full_match(x[1], '[+-]?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
                         AND regexp_full_match(x[2], '[+-]?[0-9]+') AND TRY_CAST(x[2] AS BIGINT) IS NOT NULL
                         AND regexp_full_match(x[5], '[+-]?[0-9]+') AND TRY_CAST(x[5] AS BIGINT) IS NOT NULL
        WHEN 'marketing' THEN regexp_full_match(x[1], '[+-]?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
                          AND regexp_full_match(x[4], '[+-]?[0-9]+') AND TRY_CAST(x[4] AS BIGINT) IS NOT NULL
      END AS nums_ok FROM n)
SELECT file_name, line_no, source,
       CASE WHEN need IS NULL THEN 'unknown_source' WHEN k < need THEN 'short'
            WHEN NOT nums_ok THEN 'bad_number' ELSE 'ok' END AS status
FROM v
