SELECT id, regexp_replace(text, '[^A-Za-z ]', ' ', 'g') AS cleaned FROM labelled_posts
