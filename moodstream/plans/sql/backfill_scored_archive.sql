WITH versions AS (
    SELECT min(model_id) AS oldest, max(model_id) AS newest,
           make_timestamp(epoch_us(arg_max(published_at, model_id)))::DATE AS since
    FROM saved_models
)
SELECT day, model_id, count(*) AS n_rows, count(*) FILTER (margin > 0) AS n_positive
FROM feed CROSS JOIN versions JOIN text_margins ON text = value
WHERE len(tokens) > 0 AND model_id = CASE WHEN day >= since THEN newest ELSE oldest END
GROUP BY day, model_id
