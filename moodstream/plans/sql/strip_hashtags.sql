SELECT post_id, received_at, regexp_replace(trim(value, ' '), $hashtag, '', 'g') AS cleaned
FROM posts
