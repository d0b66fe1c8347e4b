SELECT (SELECT count(*) FROM used_labels) AS n_used,
       (SELECT count(*) FROM audit_sheet) - (SELECT count(*) FROM used_labels) AS n_skipped,
       sum(n_true * 2 * n_correct / (n_true + n_predicted)) / sum(n_true) AS weighted_f1,
       sum(n_true * n_correct / greatest(n_predicted, 1)) / sum(n_true) AS weighted_precision,
       sum(n_correct) / sum(n_true) AS weighted_recall
FROM audit_classes
