-- Running reading with the highest level per sensor; earliest wins ties.
WITH a AS (SELECT seq, id, ts, vc,
                  max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM water_readings WHERE vc IS NOT NULL),
b AS (SELECT *, (pm IS NULL OR vc > pm) AS rec FROM a)
SELECT seq, id,
       last_value(CASE WHEN rec THEN seq END IGNORE NULLS) OVER w AS max_seq,
       last_value(CASE WHEN rec THEN ts END IGNORE NULLS) OVER w AS max_ts,
       last_value(CASE WHEN rec THEN vc END IGNORE NULLS) OVER w AS max_vc
FROM b WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
