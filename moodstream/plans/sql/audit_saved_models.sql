WITH scored AS (
    SELECT model_id, hand, margin, (margin > 0)::INT AS pred
    FROM audit_sheet a JOIN text_margins m ON m.text IS NOT DISTINCT FROM a.text WHERE hand IN (0, 1)
),
class_f1 AS (
    SELECT model_id, count(*) AS n_true, 2 * count(*) FILTER (pred = hand)
           / (count(*) + (SELECT count(*) FROM scored o WHERE o.model_id = s.model_id AND o.pred = s.hand)) AS f1
    FROM scored s GROUP BY model_id, hand
),
ranks AS (
    SELECT model_id, hand, rank() OVER (PARTITION BY model_id ORDER BY margin)
           + (count(*) OVER (PARTITION BY model_id, margin) - 1) / 2 AS mid_rank
    FROM scored
),
areas AS (
    SELECT model_id, (sum(mid_rank * hand) - sum(hand) * (sum(hand) + 1) / 2) / nullif(sum(hand) * sum(1 - hand), 0) AS roc_auc
    FROM ranks GROUP BY model_id
)
SELECT model_id, coalesce(sum(n_true), 0)::BIGINT AS n_used, sum(f1 * n_true) / sum(n_true) AS weighted_f1, roc_auc
FROM saved_models LEFT JOIN class_f1 USING (model_id) LEFT JOIN areas USING (model_id) GROUP BY model_id, roc_auc
