SELECT id, unnest(range(len(tokens)))::INT AS position, unnest(tokens) AS word FROM corpus
