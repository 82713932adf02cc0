WITH clicks AS (SELECT user_id, ts, max(ad_id) AS ad_id FROM ad_clicks GROUP BY ALL)
SELECT b.seq, b.user_id, b.item_id, c.ad_id, c.ts AS click_ts
FROM (SELECT * FROM user_behavior WHERE behavior = 'buy') b
ASOF LEFT JOIN clicks c ON b.user_id = c.user_id AND b.ts >= c.ts
