WITH dated AS (
    SELECT pred, hand, (SELECT min(day) FROM feed f WHERE f.post_id = u.post_id) AS day FROM used_labels u
),
classes AS (
    SELECT day, count(*) AS n_true, count(*) FILTER (pred = hand) AS n_correct,
           (SELECT count(*) FROM dated o WHERE o.day IS NOT DISTINCT FROM d.day AND o.pred = d.hand) AS n_predicted
    FROM dated d GROUP BY day, hand
)
SELECT day, sum(n_true)::BIGINT AS n_used, sum(n_correct) / sum(n_true) AS accuracy,
       sum(n_true * 2 * n_correct / (n_true + n_predicted)) / sum(n_true) AS weighted_f1
FROM classes GROUP BY day
