SELECT id, term_index, term, n::INT AS count FROM corpus_counts JOIN vocabulary USING (term)
