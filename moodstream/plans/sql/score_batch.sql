SELECT post_id, received_at, n_known, margin, predicted FROM scored_feed
