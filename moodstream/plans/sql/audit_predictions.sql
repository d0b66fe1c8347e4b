WITH records AS (SELECT numbers[2] AS pred, numbers[3] AS hand FROM csv_records WHERE source = 'audit'),
used AS (SELECT * FROM records WHERE pred IS NOT NULL AND hand IS NOT NULL),
class_f1 AS (
    SELECT count(*) AS n_true,
           2 * count(*) FILTER (pred = hand) / (count(*) + (SELECT count(*) FROM used o WHERE o.pred = u.hand)) AS f1
    FROM used u GROUP BY hand
)
SELECT (SELECT count(*) FROM records) AS n_records, (SELECT count(*) FROM used) AS n_used,
       sum(f1 * n_true) / sum(n_true) AS weighted_f1
FROM class_f1
