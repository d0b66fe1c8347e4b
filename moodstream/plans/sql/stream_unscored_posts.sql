WITH answers AS (
    SELECT p.post_id, p.received_at, count(l.predicted) AS n_usable
    FROM posts p JOIN prediction_log l
      ON l.post_id = p.post_id AND l.scored_at BETWEEN p.received_at AND p.received_at + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT post_id, received_at, CASE WHEN n_usable = 0 THEN 'failed' ELSE 'missing' END AS reason
FROM posts LEFT JOIN answers USING (post_id, received_at)
WHERE coalesce(n_usable, 0) = 0
