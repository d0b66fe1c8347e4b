SELECT p.post_id, received_at, scored_at, value, predicted
FROM posts p JOIN prediction_log l
  ON l.post_id = p.post_id AND scored_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
