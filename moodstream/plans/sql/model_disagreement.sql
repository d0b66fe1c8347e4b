WITH verdicts AS (
    SELECT o.model_id AS old_model, n.model_id AS new_model, o.margin > 0 AS was, n.margin > 0 AS becomes
    FROM feed JOIN text_margins o ON o.text = value JOIN text_margins n ON n.text = value
    WHERE len(tokens) > 0
)
SELECT o.model_id AS old_model, n.model_id AS new_model, count(was) AS n_rows,
       count(*) FILTER (NOT was AND becomes) AS to_positive, count(*) FILTER (was AND NOT becomes) AS to_negative,
       avg((was = becomes)::INT) AS agreement
FROM saved_models o JOIN saved_models n ON o.model_id < n.model_id
LEFT JOIN verdicts v ON v.old_model = o.model_id AND v.new_model = n.model_id
GROUP BY o.model_id, n.model_id
