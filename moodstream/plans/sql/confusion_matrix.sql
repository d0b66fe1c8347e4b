SELECT hand, pred, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY hand) AS share_of_hand
FROM used_labels GROUP BY hand, pred
