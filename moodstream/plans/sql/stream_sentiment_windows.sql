WITH counted AS (
    SELECT * FROM scored_feed WHERE abs(epoch_us(received_at) - epoch_us(posted_at)) <= 3600 * 1000000::BIGINT
    QUALIFY row_number() OVER (PARTITION BY post_id, posted_at ORDER BY received_at) = 1
)
SELECT date_trunc('hour', make_timestamp(epoch_us(posted_at))) AS window_start,
       count(*) FILTER (predicted = 1) AS n_positive, count(*) FILTER (predicted = 0) AS n_negative
FROM counted WHERE len(tokens) > 0 GROUP BY ALL
