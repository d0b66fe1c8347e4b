WITH answers AS (
    SELECT p.post_id, p.received_at, first(l.predicted ORDER BY l.scored_at, l.predicted) AS logged
    FROM (SELECT DISTINCT post_id, received_at FROM posts) p JOIN prediction_log l
      ON l.post_id = p.post_id AND l.scored_at BETWEEN p.received_at AND p.received_at + INTERVAL 10 MINUTE
    WHERE l.predicted IN (0, 1)
    GROUP BY ALL
)
SELECT post_id, received_at,
       CASE WHEN logged IS NOT NULL THEN 'log' WHEN len(tokens) > 0 THEN 'rescored' ELSE 'tokenless' END AS source,
       coalesce(logged, CASE WHEN len(tokens) > 0 THEN predicted END) AS predicted
FROM scored_feed LEFT JOIN answers USING (post_id, received_at)
