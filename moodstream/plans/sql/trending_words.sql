WITH daily AS (SELECT day, word, count(*) AS count FROM feed_words GROUP BY ALL),
grown AS (
    SELECT t.day, t.word, t.count, coalesce(y.count, 0) AS previous_count, t.count / (previous_count + 1) AS growth
    FROM daily t LEFT JOIN daily y ON y.word = t.word AND y.day = t.day - 1
    WHERE t.count >= 5 AND t.day > (SELECT min(day) FROM feed)
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY growth DESC, count DESC, word)::INT AS rank,
       word, count, previous_count, growth
FROM grown QUALIFY rank <= 10
