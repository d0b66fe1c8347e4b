WITH lowered AS (
    SELECT id, lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS text
    FROM labelled_posts
),
split AS (SELECT id, regexp_extract_all(coalesce(text, ''), '[^ \t\n\v\f\r]+') AS pieces FROM lowered)
SELECT id, coalesce(array_to_string(pieces, ' '), '') AS tokens, len(pieces)::INT AS n_tokens FROM split
