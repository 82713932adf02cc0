-- Running count of distinct visitors after every page view.
WITH p AS (SELECT seq, user_id, min(seq) OVER (PARTITION BY user_id) AS first_seq FROM user_behavior WHERE behavior = 'pv')
SELECT seq, user_id, sum(CASE WHEN seq = first_seq THEN 1 ELSE 0 END) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS uv_count FROM p
