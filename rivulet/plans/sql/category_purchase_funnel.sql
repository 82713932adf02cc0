WITH viewed AS (SELECT category_id, user_id, min(ts) AS at FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
carted AS (SELECT category_id, user_id, min(b.ts) AS at FROM user_behavior b JOIN viewed v USING (category_id, user_id)
           WHERE behavior = 'cart' AND b.ts >= v.at GROUP BY ALL),
bought AS (SELECT DISTINCT category_id, user_id FROM user_behavior b JOIN carted c USING (category_id, user_id)
           WHERE behavior = 'buy' AND b.ts >= c.at)
SELECT v.category_id, count(*) AS viewers, count(c.user_id) AS carters, count(b.user_id) AS buyers
FROM viewed v LEFT JOIN carted c USING (category_id, user_id) LEFT JOIN bought b USING (category_id, user_id)
GROUP BY v.category_id
