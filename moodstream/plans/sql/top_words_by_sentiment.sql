SELECT day, predicted, row_number() OVER (PARTITION BY day, predicted ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS count
FROM (SELECT day, predicted, unnest(tokens) AS word FROM scored_feed)
GROUP BY day, predicted, word QUALIFY rank <= 10
