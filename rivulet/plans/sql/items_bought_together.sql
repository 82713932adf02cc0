WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
pairs AS (SELECT a.item_id, b.item_id AS companion_id, count(*) AS buyers
          FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, companion_id) AS place, companion_id, buyers
FROM pairs QUALIFY place <= 3
