WITH own AS (
    SELECT coalesce(list(lower(piece)), []) AS own_list
    FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS piece FROM custom_stop_lines)
),
cleaned AS (SELECT *, list_filter(words, lambda w: NOT list_contains(own_list, w)) AS kept FROM feed, own)
SELECT post_id, received_at, coalesce(array_to_string(kept, ' '), '') AS clean_tokens,
       (len(words) - len(kept))::INT AS n_dropped
FROM cleaned
