SELECT word, count, rank FROM word_ranking WHERE rank <= 10
