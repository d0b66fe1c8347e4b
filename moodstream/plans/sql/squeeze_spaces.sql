SELECT id, regexp_replace(trim(text, ' '), '"|[ \t\n\v\f\r]{2,}', ' ', 'g') AS cleaned FROM labelled_posts
