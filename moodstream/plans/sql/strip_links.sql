SELECT post_id, received_at, regexp_replace(value, $link_prefix, '') AS cleaned FROM posts
