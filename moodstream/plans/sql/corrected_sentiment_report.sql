WITH strata AS (
    SELECT day, predicted, class, count(*) AS size, count(label) AS n,
           count(*) FILTER (label = class) / nullif(count(label), 0) AS p,
           count(*) / sum(count(*)) OVER (PARTITION BY day, class) AS w
    FROM first_deliveries LEFT JOIN settled_labels USING (post_id), (SELECT unnest([0, 1, 2])::DOUBLE AS class)
    WHERE len(tokens) > 0
    GROUP BY day, predicted, class
)
SELECT day, class, sum(size)::BIGINT AS n_posts, sum(n)::BIGINT AS n_labelled,
       coalesce(sum(w) FILTER (predicted = class), 0) AS raw_share,
       CASE WHEN min(n) > 0 THEN sum(w * p) END AS corrected_share,
       CASE WHEN min(n) > 1 THEN sqrt(sum(w * w * (1 - n / size) * p * (1 - p) / nullif(n - 1, 0))) END AS std_error
FROM strata GROUP BY day, class
