WITH split AS (
    SELECT id, regexp_extract_all(coalesce(text, ''), '[^ \t\n\v\f\r]+') AS pieces,
           list_filter(pieces, lambda p: NOT list_contains(stop_list, lower(replace(p, 'İ', 'i' || chr(775))))) AS others
    FROM labelled_posts, stops
)
SELECT id, coalesce(array_to_string(others, ' '), '') AS kept, len(others)::INT AS n_kept,
       (len(pieces) - len(others))::INT AS n_dropped
FROM split
