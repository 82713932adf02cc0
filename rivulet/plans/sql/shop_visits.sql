WITH gaps AS (SELECT *, coalesce(ts - lag(ts) OVER w > 1800, true)::INT AS opens FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
visits AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM gaps)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS actions,
       count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases,
       first(item_id ORDER BY ts, seq) AS entry_item_id, last(item_id ORDER BY ts, seq) AS exit_item_id
FROM visits GROUP BY user_id, visit
