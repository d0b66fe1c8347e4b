SELECT day, post_id, received_at, value, predicted FROM scored_feed WHERE len(tokens) > 0
