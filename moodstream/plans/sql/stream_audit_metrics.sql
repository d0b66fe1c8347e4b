SELECT (SELECT count(*) FROM used_labels) AS n_used, sum(n_correct) / sum(n_true) AS accuracy,
       sum(n_true * 2 * n_correct / (n_true + n_predicted)) / sum(n_true) AS weighted_f1
FROM audit_classes
