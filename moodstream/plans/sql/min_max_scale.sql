WITH elements AS (
    SELECT vec_id, unnest(range(len(embedding)))::INT AS dim, unnest(embedding)::DOUBLE AS x FROM embeddings
),
ranges AS (SELECT dim, min(x) AS low, max(x) AS high FROM elements WHERE isfinite(x) GROUP BY dim)
SELECT vec_id, dim,
       CASE WHEN isfinite(x) THEN CASE WHEN low = high THEN 0.5 ELSE (x - low) / (high - low) END END AS scaled
FROM elements LEFT JOIN ranges USING (dim)
