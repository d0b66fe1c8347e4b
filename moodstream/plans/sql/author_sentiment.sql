WITH timeline AS (
    SELECT author_id, predicted, lag(predicted) OVER in_order AS before, row_number() OVER in_order AS position
    FROM first_deliveries WHERE author_id IS NOT NULL AND len(tokens) > 0
    WINDOW in_order AS (PARTITION BY author_id ORDER BY received_at, post_id)
)
SELECT author_id, count(*) AS n_posts, avg(predicted) AS positive_share,
       arg_max(predicted, position) AS last_predicted, count(*) FILTER (predicted <> before) AS n_flips
FROM timeline GROUP BY author_id
