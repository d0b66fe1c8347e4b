WITH terms AS (
    SELECT term, coalesce(sum(n) FILTER (class = 0), 0)::BIGINT AS n0, coalesce(sum(n) FILTER (class = 1), 0)::BIGINT AS n1
    FROM corpus_counts WHERE class IN (0, 1)
    GROUP BY term HAVING count(*) >= 5 ORDER BY sum(n) DESC, term LIMIT 2000
)
SELECT term, n0, n1, ln((n1 + 1) / sum(n1 + 1) OVER ()) - ln((n0 + 1) / sum(n0 + 1) OVER ()) AS weight,
       (SELECT ln((count(*) FILTER (class = 1) + 1) / (count(*) FILTER (class = 0) + 1)) FROM corpus) AS intercept
FROM terms
