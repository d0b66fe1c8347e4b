WITH runs AS (SELECT unnest(range(5))::INT AS run),
sides AS (SELECT run, id, class, bucket // 20 <> run AS trains FROM runs, corpus WHERE class IN (0, 1)),
priors AS (
    SELECT run, class AS label, ln((count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY run)) AS log_prior
    FROM sides WHERE trains GROUP BY run, class
),
training AS (SELECT run, class AS label, term, n FROM sides JOIN corpus_counts USING (id, class) WHERE trains),
terms AS (
    SELECT run, term FROM training GROUP BY run, term HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY sum(n) DESC, term) <= 2000
),
likelihoods AS (
    SELECT run, label, term,
           ln((coalesce(sum(n), 0) + 1) / sum(coalesce(sum(n), 0) + 1) OVER (PARTITION BY run, label)) AS weight
    FROM priors JOIN terms USING (run) LEFT JOIN training USING (run, label, term) GROUP BY run, label, term
),
scores AS (
    SELECT run, id, class, label, log_prior + coalesce(sum(n * weight), 0) AS score
    FROM sides JOIN priors USING (run)
    LEFT JOIN corpus_counts USING (id, class) LEFT JOIN likelihoods USING (run, label, term)
    WHERE NOT trains GROUP BY run, id, class, label, log_prior
),
predictions AS (
    SELECT run, id, class, label AS predicted, score FROM scores
    QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY round(score, 9) DESC, label) = 1
),
class_f1 AS (
    SELECT run, count(*) AS n_true, 2 * count(*) FILTER (predicted = class)
           / (count(*) + (SELECT count(*) FROM predictions o WHERE o.run = p.run AND o.predicted = p.class)) AS f1
    FROM predictions p GROUP BY run, class
)
SELECT run AS fold, (SELECT count(*) FROM sides s WHERE s.run = c.run AND trains) AS n_train,
       sum(n_true)::BIGINT AS n_test, (SELECT count(*) FROM terms t WHERE t.run = c.run) AS n_terms,
       sum(f1 * n_true) / sum(n_true) AS weighted_f1
FROM class_f1 c GROUP BY run
