WITH reviews AS (
    SELECT post_id, hand, count(*) OVER (PARTITION BY post_id) AS n_reviews
    FROM audit_sheet WHERE post_id IS NOT NULL AND hand IN (0, 1, 2)
),
classes AS (SELECT count(*) AS n FROM reviews WHERE n_reviews >= 2 GROUP BY hand),
disagreement AS (
    SELECT coalesce(sum(1 / (one.n_reviews - 1)), 0) AS observed
    FROM reviews one JOIN reviews other ON one.post_id = other.post_id AND one.hand <> other.hand
),
audited AS (
    SELECT post_id, count(*) FILTER (hand IN (0, 1, 2)) AS n_reviews
    FROM audit_sheet WHERE post_id IS NOT NULL GROUP BY post_id
)
SELECT post_id, n_reviews, label,
       CASE WHEN n_reviews = 0 THEN 'unreviewed' WHEN label IS NULL THEN 'disputed' ELSE 'settled' END AS status,
       (SELECT 1 - (sum(n) - 1) * any_value(observed) / nullif(sum(n) * sum(n) - sum(n * n), 0)
        FROM classes, disagreement) AS agreement
FROM audited LEFT JOIN settled_labels USING (post_id)
