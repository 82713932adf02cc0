-- Behaviour, marketing and ad-click rows as one activity stream.
SELECT user_id, ts AS ts_s, 'behavior' AS source, behavior AS action FROM user_behavior
UNION ALL SELECT user_id, CAST(floor(ts / 1000) AS BIGINT), 'marketing', behavior FROM marketing_events
UNION ALL SELECT user_id, ts, 'ad_click', 'click' FROM ad_clicks
