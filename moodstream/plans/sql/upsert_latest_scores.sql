SELECT post_id, received_at, value, CASE WHEN len(tokens) > 0 THEN predicted END AS predicted
FROM scored_feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) = 1
