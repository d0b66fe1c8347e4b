"""Classification metrics computed from a DataFrame of labels and predictions.

Any finite value is a valid class; rows without a finite label and prediction are skipped. The optional
``weight`` column holds frequency weights, and ``by`` computes metrics per group in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from moodstream.execution import materialize
from moodstream.functions.numbers import is_finite, ratio_or_zero
from moodstream.operators.ranking import with_range_slices


def is_valid_pair(label_col: str, prediction_col: str) -> Column:
    return is_finite(col(label_col)) & is_finite(col(prediction_col))


def confusion_counts(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for each observed (label, prediction) pair. Supports streaming DataFrames."""
    valid_df = df.filter(is_valid_pair(label_col, prediction_col))
    return valid_df.groupBy(*by, label_col, prediction_col).agg(
        count("*").alias("n_rows")
    )


def confusion_matrix(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return the confusion counts with ``share``, the count normalized by true class."""
    class_total = F.sum("n_rows").over(Window.partitionBy(label_col))
    return confusion_counts(df, label_col, prediction_col).withColumn(
        "share", col("n_rows") / class_total
    )


def class_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``n_true``, ``n_predicted`` and ``n_correct`` per ``class``. Skipped rows count under the null class."""
    n_rows = col(weight) if weight else lit(1)
    is_valid = is_valid_pair(label_col, prediction_col)
    class_entries = array(
        struct(
            when(is_valid, col(label_col)).alias("class"), lit(True).alias("is_truth")
        ),
        struct(
            when(is_valid, col(prediction_col)).alias("class"),
            lit(False).alias("is_truth"),
        ),
    )
    is_correct = is_valid & (col(label_col) == col(prediction_col))
    unpivoted = df.select(
        *by,
        n_rows.alias("n_rows"),
        is_correct.alias("is_correct"),
        inline(class_entries),
    )
    is_truth = col("is_truth")
    return unpivoted.groupBy(*by, "class").agg(
        _sum_where(is_truth, "n_rows").alias("n_true"),
        _sum_where(~is_truth, "n_rows").alias("n_predicted"),
        _sum_where(is_truth & col("is_correct"), "n_rows").alias("n_correct"),
    )


def class_scores(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class."""
    counts = class_counts(df, label_col, prediction_col).filter(
        col("class").isNotNull()
    )
    return counts.withColumns(
        {f"class_{name}": score for name, score in _class_score_columns().items()}
    )


def weighted_scores(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute accuracy and support-weighted F1, precision and recall.

    ``n_used`` and ``n_skipped`` count valid and invalid rows; the scores are null if no rows are valid.
    ``tp``, ``fp``, ``fn`` and ``tn`` form the binary confusion matrix, with 1 as the positive class.
    """
    class_label = col("class")
    n_used = _sum_where(class_label.isNotNull(), "n_true")
    tp = _sum_where(class_label == 1, "n_correct")
    return (
        class_counts(df, label_col, prediction_col, by, weight)
        .groupBy(*by)
        .agg(
            n_used.alias("n_used"),
            _sum_where(class_label.isNull(), "n_true").alias("n_skipped"),
            try_divide(F.sum("n_correct"), n_used).alias("accuracy"),
            *(
                try_divide(F.sum(score * col("n_true")), n_used).alias(
                    f"weighted_{name}"
                )
                for name, score in _class_score_columns().items()
            ),
            tp.alias("tp"),
            (_sum_where(class_label == 1, "n_predicted") - tp).alias("fp"),
            (_sum_where(class_label == 1, "n_true") - tp).alias("fn"),
            _sum_where(class_label == 0, "n_correct").alias("tn"),
        )
    )


def margin_counts(
    df: DataFrame, label_col: str, margin_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows labelled 1 (``n_positive``) and 0 (``n_negative``) at each distinct margin."""
    return df.groupBy(*by, margin_col).agg(
        count_if(col(label_col) == 1).alias("n_positive"),
        count_if(col(label_col) == 0).alias("n_negative"),
    )


def roc_auc(counts: DataFrame, margin_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC from the output of ``margin_counts``; null if either class is missing.

    AUC is the fraction of positive-negative pairs that the margin ranks correctly, with ties counting as half.
    Pairs are counted with cumulative sums, first within range partitions of the margin and then across them.
    """
    n_positive = col("n_positive").cast("double")
    n_negative = col("n_negative")

    def count_preceding_negatives(window: Window) -> Column:
        return (
            F.sum(n_negative).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - n_negative
        )

    preceding_in_partition = count_preceding_negatives(
        Window.partitionBy(*by, "slice").orderBy(margin_col)
    )
    partition_totals = (
        with_range_slices(counts, *by, margin_col)
        .withColumn("pairs", n_positive * (preceding_in_partition + n_negative / 2))
        .groupBy(*by, "slice")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "pairs"))
        )
    )
    partition_offset = count_preceding_negatives(
        Window.partitionBy(*by).orderBy("slice")
    )
    return (
        partition_totals.withColumn(
            "pairs", col("pairs") + n_positive * partition_offset
        )
        .groupBy(*by)
        .agg(
            try_divide(F.sum("pairs"), F.sum(n_positive) * F.sum(n_negative)).alias(
                "roc_auc"
            )
        )
    )


def threshold_sweep(
    df: DataFrame, label_col: str, margin_col: str, steps_per_unit: int = 1024
) -> DataFrame:
    """Compute class 1 precision and recall per ``threshold``, treating margins at or above it as positive.

    Thresholds are margins rounded down to a grid. Cumulative sums are computed within unit-width margin
    buckets, each holding at most ``steps_per_unit`` rows, and then across buckets.
    """
    threshold = floor(col(margin_col) * steps_per_unit) / steps_per_unit
    counts = margin_counts(
        df.withColumn("threshold", threshold), label_col, "threshold"
    )
    counts = materialize(counts.withColumn("unit", floor("threshold")), "thresholds")
    bucket_totals = counts.groupBy("unit").agg(
        *(F.sum(name).alias(name) for name in ("n_positive", "n_negative"))
    )
    global_window = Window.orderBy(desc("unit"))
    bucket_offsets = bucket_totals.select(
        "unit",
        (F.sum("n_positive").over(global_window) - col("n_positive")).alias(
            "positive_above"
        ),
        (F.sum("n_negative").over(global_window) - col("n_negative")).alias(
            "negative_above"
        ),
        F.sum("n_positive").over(Window.partitionBy()).alias("all_positive"),
    )
    bucket_window = Window.partitionBy("unit").orderBy(desc("threshold"))
    cumulative_counts = counts.join(bucket_offsets, "unit").select(
        "threshold",
        (col("positive_above") + F.sum("n_positive").over(bucket_window)).alias("tp"),
        (col("negative_above") + F.sum("n_negative").over(bucket_window)).alias("fp"),
        "all_positive",
    )
    return cumulative_counts.select(
        "threshold",
        "tp",
        "fp",
        try_divide("tp", col("tp") + col("fp")).alias("positive_precision"),
        try_divide("tp", "all_positive").alias("positive_recall"),
    )


def _class_score_columns() -> dict[str, Column]:
    n_correct = col("n_correct")
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    return {
        "precision": ratio_or_zero(n_correct, n_predicted),
        "recall": ratio_or_zero(n_correct, n_true),
        "f1": ratio_or_zero(2 * n_correct, n_true + n_predicted),
    }


def _sum_where(condition: Column, column: str) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))
