SELECT day, value AS text, predicted AS pred, NULL::DOUBLE AS hand FROM scored_feed WHERE len(tokens) > 0
