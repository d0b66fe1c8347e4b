WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(received_at))) - to_hours(6 * back) AS window_start, word
    FROM feed_words, range(4) AS steps(back)
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS count
FROM windowed GROUP BY window_start, word QUALIFY rank <= 10
