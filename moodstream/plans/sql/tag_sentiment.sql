-- Each match takes in the word before a sign, so a sign directly after a word or a tag shows in the match.
WITH runs AS (
    SELECT post_id, len(tokens) > 0 AS is_scored, predicted,
           unnest(regexp_extract_all(value, '[#@]?\w+(?:[#@]\w+)*')) AS run
    FROM first_deliveries
),
tags AS (
    SELECT DISTINCT post_id, is_scored, predicted, lower(regexp_extract(run, '^[#@]\w+')) AS tag
    FROM runs WHERE run[1] IN ('#', '@')
)
SELECT tag, count(*) AS n_posts, count(*) FILTER (is_scored) AS n_scored,
       avg(predicted) FILTER (is_scored) AS positive_share
FROM tags GROUP BY tag
