SELECT word, count(*) AS count, min(day) AS first_day, max(day) AS last_day FROM feed_words GROUP BY word
