SELECT class, n_true, n_predicted, n_correct, n_correct / greatest(n_predicted, 1) AS class_precision,
       n_correct / greatest(n_true, 1) AS class_recall, 2 * n_correct / (n_true + n_predicted) AS class_f1
FROM audit_classes
