WITH unlinked AS (
    SELECT post_id, received_at, stop_list,
           regexp_replace(coalesce(value, ''), $whole_link, '\1', 'g') AS text,
           len(regexp_extract_all(coalesce(value, ''), $whole_link))::INT AS n_links
    FROM posts, stops
),
cleaned AS (
    SELECT *, regexp_replace(regexp_replace(text, $mention, '\1', 'g'), $hashtag, '', 'g') AS bare,
           list_filter(list_transform(regexp_extract_all(bare, '[A-Za-z]{3,}'), lambda w: lower(w)),
                       lambda w: NOT list_contains(stop_list, w)) AS tokens
    FROM unlinked
)
SELECT post_id, received_at, coalesce(array_to_string(tokens, ' '), '') AS clean_tokens,
       len(tokens)::INT AS n_tokens, n_links
FROM cleaned
