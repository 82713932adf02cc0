WITH views AS (SELECT (ts // 300 - unnest(range(12))) * 300 AS window_start, item_id FROM user_behavior WHERE behavior = 'pv'),
counted AS (SELECT window_start, item_id, count(*) AS views FROM views GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS place, item_id, views
FROM counted QUALIFY place <= 3
