WITH d AS (SELECT DISTINCT ON (file_name, line_no) source, string_split(rtrim(line, ','), ',') AS x FROM raw_log_lines
           WHERE source IN ('behavior', 'ad_click', 'order')),
shaped AS (
  SELECT source, CASE source WHEN 'order' THEN [x[1], x[4]] WHEN 'ad_click' THEN [x[1], x[2], x[5]] ELSE [x[1], x[2], x[3], x[5]] END AS numbers,
         CASE source WHEN 'order' THEN x[2] WHEN 'behavior' THEN x[4] END AS kind,
         source != 'behavior' OR TRY_CAST(x[3] AS INTEGER) IS NOT NULL AS fits,
         len(x) >= CASE source WHEN 'order' THEN 4 ELSE 5 END AS complete
  FROM d),
good AS (
  SELECT source, kind, TRY_CAST(numbers[1] AS BIGINT) AS user_id, TRY_CAST(numbers[-1] AS BIGINT) AS seen FROM shaped
  WHERE complete AND fits AND len(list_filter(numbers, lambda n: NOT coalesce(
    regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS BIGINT) IS NOT NULL, false))) = 0)
SELECT floor(seen / 86400)::BIGINT * 86400 AS day_start,
       count(*) FILTER (source = 'behavior' AND kind = 'pv') AS page_views,
       count(DISTINCT user_id) FILTER (source = 'behavior' AND kind = 'pv') AS visitors,
       count(*) FILTER (source = 'ad_click') AS ad_clicks,
       count(*) FILTER (source = 'order' AND kind = 'create') AS orders_created,
       count(*) FILTER (source = 'order' AND kind = 'pay') AS orders_paid
FROM good GROUP BY ALL
