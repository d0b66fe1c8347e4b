SELECT post_id, received_at, regexp_replace(trim(value, ' '), $mention, '\1', 'g') AS cleaned
FROM posts
