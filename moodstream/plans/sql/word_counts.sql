SELECT word, count FROM word_ranking
