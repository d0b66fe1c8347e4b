WITH classes AS (SELECT class, count(*) AS n_rows FROM corpus WHERE class IN (0, 1, 2) GROUP BY class),
terms AS (
    SELECT term FROM corpus_counts WHERE class IN (0, 1, 2)
    GROUP BY term HAVING count(*) >= 5 ORDER BY sum(n) DESC, term LIMIT 2000
),
cells AS (
    SELECT class, term, n_rows, coalesce(sum(n), 0)::BIGINT AS n_occurrences
    FROM classes CROSS JOIN terms LEFT JOIN corpus_counts USING (class, term) GROUP BY ALL
)
SELECT class, term, n_occurrences,
       ln((n_occurrences + 1) / sum(n_occurrences + 1) OVER (PARTITION BY class)) AS log_likelihood,
       ln((n_rows + 1) / (SELECT sum(n_rows + 1) FROM classes)) AS log_prior
FROM cells
