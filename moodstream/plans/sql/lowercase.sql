-- DuckDB maps letter by letter, so the two rules that do more than that are spelled out.
SELECT id, lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS cleaned
FROM labelled_posts
