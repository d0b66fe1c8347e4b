-- The text is cut into words, each with the white space after it, and single other characters.
SELECT id, CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(list_filter(
    regexp_extract_all(text, '(?s)(?:[\p{L}\p{Nd}]\p{Mn}*|_)+[ \t\n\v\f\r]?|.'),
    lambda piece: NOT regexp_full_match(piece, '[A-Za-z0-9_]{1,2}[ \t\n\v\f\r]?')), ''), '') END AS cleaned
FROM labelled_posts
