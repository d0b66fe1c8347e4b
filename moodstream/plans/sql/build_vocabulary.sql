SELECT term, term_index, n_occurrences, n_rows FROM vocabulary
