WITH hours AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
           count(*) AS n, count(*) FILTER (predicted = 0) AS negative
    FROM scored_feed WHERE len(tokens) > 0 GROUP BY ALL
)
SELECT h.hour_start, h.n AS n_rows, h.negative / h.n AS negative_share, sum(b.negative) / sum(b.n) AS baseline_share,
       coalesce(h.n >= 20 AND 5 * (h.negative * sum(b.n) - sum(b.negative) * h.n) >= h.n * sum(b.n), false) AS is_spike
FROM hours h LEFT JOIN hours b ON b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
GROUP BY h.hour_start, h.n, h.negative
