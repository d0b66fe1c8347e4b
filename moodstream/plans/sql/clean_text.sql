SELECT post_id, received_at, coalesce(array_to_string(tokens, ' '), '') AS clean_tokens, len(tokens)::INT AS n_tokens
FROM feed
