SELECT day, count(*) AS n_rows, count(*) FILTER (len(tokens) = 0) AS n_tokenless,
       count(*) FILTER (len(tokens) > 0 AND n_known = 0) AS n_blind, sum(len(tokens))::BIGINT AS n_tokens,
       (SELECT count(DISTINCT word) FROM feed_words w
        WHERE w.day = f.day AND word NOT IN (SELECT term FROM current_terms)) AS n_unknown_words,
       sum(n_known) / nullif(sum(len(tokens)), 0) AS coverage
FROM scored_feed f GROUP BY day
