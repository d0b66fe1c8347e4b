SELECT post_id, day, array_to_string(tokens, ',') AS clean_tokens FROM feed WHERE len(tokens) > 0
