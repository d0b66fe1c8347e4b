SELECT id, term_index, term, n * ln(((SELECT count(*) FROM corpus) + 1) / (n_rows + 1)) AS weight
FROM corpus_counts JOIN vocabulary USING (term)
