SELECT word, count FROM word_ranking WHERE rank <= 10
