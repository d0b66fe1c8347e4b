WITH scored AS (
    SELECT hand, floor(margin * 1024) / 1024 AS threshold
    FROM audit_sheet a JOIN current_margins m ON m.text IS NOT DISTINCT FROM a.text WHERE hand IN (0, 1)
),
swept AS (
    SELECT DISTINCT threshold, (sum(hand) OVER downwards)::BIGINT AS tp, (sum(1 - hand) OVER downwards)::BIGINT AS fp
    FROM scored WINDOW downwards AS (ORDER BY threshold DESC)
)
SELECT threshold, tp, fp, tp / (tp + fp) AS positive_precision,
       tp / (SELECT nullif(sum(hand), 0) FROM scored) AS positive_recall
FROM swept
