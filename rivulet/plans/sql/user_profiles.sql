WITH log AS (
  SELECT user_id, ts AS seen, behavior AS fact, NULL AS channel, 0 AS ms, 0 AS seq FROM user_behavior WHERE behavior IN ('pv', 'buy')
  UNION ALL SELECT user_id, ts, 'other', NULL, 0, 0 FROM user_behavior WHERE behavior NOT IN ('pv', 'buy')
  UNION ALL SELECT user_id, ts, 'click', NULL, 0, 0 FROM ad_clicks
  UNION ALL SELECT user_id, floor(ts / 1000)::BIGINT, 'marketing', channel, ts, seq FROM marketing_events
  UNION ALL SELECT user_id, event_time, CASE WHEN event_type = 'fail' THEN 'fail' ELSE 'other' END, NULL, 0, 0 FROM login_events)
SELECT user_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) FILTER (fact = 'pv') AS page_views,
       count(*) FILTER (fact = 'buy') AS purchases, count(*) FILTER (fact = 'click') AS ad_clicks,
       count(*) FILTER (fact = 'fail') AS failed_logins,
       last(channel ORDER BY ms, seq) FILTER (channel IS NOT NULL) AS last_channel
FROM log GROUP BY user_id
