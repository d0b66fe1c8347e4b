SELECT word, count, rank FROM word_ranking WHERE rank <= 1000 AND word NOT IN (SELECT term FROM current_terms)
