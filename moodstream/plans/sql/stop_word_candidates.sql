WITH totals AS (SELECT count(*) AS n, count(*) FILTER (class = 1) AS positive FROM corpus WHERE class IN (0, 1)),
words AS (
    SELECT term AS word, count(*) AS n_rows, count(*) FILTER (class = 1) AS n_positive
    FROM corpus_counts WHERE class IN (0, 1) GROUP BY term
)
SELECT word, n_rows, n_positive / n_rows AS positive_share
FROM words, totals
WHERE n_rows >= 5 AND 200 * n_rows >= n AND 20 * abs(n_positive * n - positive * n_rows) <= n_rows * n
