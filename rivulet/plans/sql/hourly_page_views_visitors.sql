-- Page views and distinct visitors per event-time hour.
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS hour_start, count(*) AS page_views,
       count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY ts - ts % 3600
