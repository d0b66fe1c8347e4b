SELECT 'scored' AS section, post_id, value, predicted, NULL::VARCHAR AS word, NULL::BIGINT AS count
FROM scored_feed WHERE len(tokens) > 0
UNION ALL
SELECT 'top', NULL, NULL, NULL, word, count FROM word_ranking WHERE rank <= 10
