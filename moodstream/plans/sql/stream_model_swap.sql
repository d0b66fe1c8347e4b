WITH live AS (
    SELECT *, (SELECT first(model_id ORDER BY published_at DESC, model_id DESC)
               FROM saved_models WHERE published_at <= received_at) AS model_id
    FROM feed WHERE len(tokens) > 0
)
SELECT post_id, received_at, l.model_id, (margin > 0)::INT::DOUBLE AS predicted
FROM live l LEFT JOIN text_margins m ON m.model_id = l.model_id AND m.text = l.value
