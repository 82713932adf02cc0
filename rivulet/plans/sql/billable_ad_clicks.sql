WITH RECURSIVE followed AS (
  SELECT user_id, ad_id, ts, min(ts) OVER (PARTITION BY user_id, ad_id ORDER BY ts
                                           RANGE BETWEEN 86400 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts
  FROM (SELECT DISTINCT user_id, ad_id, ts FROM ad_clicks)),
paid AS (
  SELECT user_id, ad_id, min(ts) AS ts FROM ad_clicks GROUP BY ALL
  UNION ALL
  SELECT f.user_id, f.ad_id, f.next_ts FROM paid JOIN followed f USING (user_id, ad_id, ts) WHERE f.next_ts IS NOT NULL)
SELECT ad_id, clicks, billable_clicks
FROM (SELECT ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ad_id)
JOIN (SELECT ad_id, count(*) AS billable_clicks FROM paid GROUP BY ad_id) USING (ad_id)
