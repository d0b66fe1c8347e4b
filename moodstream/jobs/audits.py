"""Audit jobs: export scored posts for manual labelling, then evaluate the models against those labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lit

from moodstream.execution import broadcast_if_small, materialize
from moodstream.functions.splits import shuffle_key
from moodstream.functions.times import utc_day
from moodstream.models.catalog import ModelCatalog, PublishedModel
from moodstream.models.learners import TWO_CLASSES
from moodstream.models.linear import LinearModel, predict_label
from moodstream.operators import metrics
from moodstream.operators.deliveries import get_first_deliveries
from moodstream.operators.diagnostics import margins_by_model
from moodstream.operators.ranking import top_k_per_group
from moodstream.operators.sentiment import with_prediction
from moodstream.sources import csv_files, csv_records, csv_sheets

SHEET_SCHEMA = "text string, pred double, hand double, day date"


def write_sheets(posts: DataFrame, model: LinearModel, path: str) -> None:
    """Write a folder of ``text,pred,hand`` files for each day of ``posts``, with ``hand`` left empty.

    A rerun replaces the sheets of the days in ``posts`` and leaves the other days as they are.
    """
    sheets_df = model.score_nonempty(posts).select(
        col("value").alias("text"),
        col("predicted").alias("pred"),
        lit(None).cast("double").alias("hand"),
        utc_day(col("received_at")).alias("day"),
    )
    writer = (
        sheets_df.hint("rebalance", "day").write.partitionBy("day").mode("overwrite")
    )
    writer.options(
        **csv_files.WRITE_OPTIONS, header=True, partitionOverwriteMode="DYNAMIC"
    ).csv(path)


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read the audit sheets as written by ``write_sheets``."""
    return csv_files.read_csv(spark, path, SHEET_SCHEMA, header=True).select(
        "day", "text", "pred", "hand"
    )


def audit_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Compute daily audit metrics from the labelled output of ``write_sheets``. Supports multiline text."""
    return audit_records(csv_sheets.read_records(spark, path), by=["day"])


def audit_files(spark: SparkSession, path: str) -> DataFrame:
    """The audit of ``text,pred,hand`` logs that hold one record per line. For sheets, use ``audit_sheets``."""
    return audit_lines(csv_records.read_lines(spark, path))


def audit_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines and compute their audit metrics."""
    return audit_records(csv_records.parse_records(lines, csv_records.AUDIT_LAYOUT))


def audit_records(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the total record count, plus the count and weighted F1 of records with both ``pred`` and ``hand``."""
    metrics_df = metrics.weighted_scores(records, "hand", "pred", by)
    return metrics_df.select(
        *by,
        (col("n_used") + col("n_skipped")).alias("n_records"),
        "n_used",
        "weighted_f1",
    )


def audit_by_day(sheet: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute audit metrics by the day each labelled post was first received. Unmatched posts get a null day.

    Both sides are aggregated per post before the join, so duplicates and null IDs cannot cause skew.
    """
    confusion_df = metrics.confusion_counts(sheet, "hand", "pred", by=["post_id"])
    first_deliveries_df = get_first_deliveries(posts.select("post_id", "received_at"))
    joined_df = confusion_df.join(first_deliveries_df, "post_id", "left").withColumn(
        "day", utc_day(col("received_at"))
    )
    metrics_df = metrics.weighted_scores(
        joined_df, "hand", "pred", by=["day"], weight="n_rows"
    )
    return metrics_df.select("day", "n_used", "accuracy", "weighted_f1")


def audit_models(sheet: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Compute each model's weighted F1 and ROC AUC on the posts manually labelled 0 or 1."""
    labelled_df = filter_binary_labels(sheet)

    def count_margins(models: list[PublishedModel]) -> DataFrame:
        return metrics.margin_counts(
            margins_by_model(labelled_df, models, "hand"),
            "hand",
            "margin",
            by=["model_id"],
        )

    margin_counts_df = catalog.report(count_margins)
    confusion_df = margin_counts_df.withColumn(
        "predicted", predict_label(col("margin"))
    ).unpivot(["model_id", "predicted"], ["n_negative", "n_positive"], "hand", "n_rows")
    confusion_df = confusion_df.withColumn(
        "hand", (col("hand") == "n_positive").cast("double")
    )
    f1_df = metrics.weighted_scores(
        confusion_df, "hand", "predicted", by=["model_id"], weight="n_rows"
    )
    return (
        catalog.saved_models.select("model_id")
        .join(f1_df, "model_id", "left")
        .join(
            metrics.roc_auc(margin_counts_df, "margin", by=["model_id"]),
            "model_id",
            "left",
        )
        .select(
            "model_id",
            coalesce("n_used", lit(0)).alias("n_used"),
            "weighted_f1",
            "roc_auc",
        )
    )


def sweep_threshold(sheet: DataFrame, model: LinearModel) -> DataFrame:
    """Compute precision and recall against the manual labels at every decision threshold of ``model``."""
    return metrics.threshold_sweep(
        model.score(filter_binary_labels(sheet), "text"), "hand", "margin"
    )


def draw_stratified_sample(
    posts: DataFrame, model: LinearModel, n_per_stratum: int = 50
) -> DataFrame:
    """Draw a deterministic sample of ``n_per_stratum`` posts per day and predicted label for manual labelling.

    ``weight`` is the number of posts each sampled post represents. Sampling uses only IDs, and the text
    is joined back for the sampled posts afterwards, which avoids shuffling the feed's text.
    """
    predictions_df = get_first_deliveries(
        with_prediction(posts, model).select("post_id", "received_at", "predicted")
    )
    strata_cols = ["day", "predicted"]
    eligible_df = materialize(
        predictions_df.filter(col("predicted").isNotNull()).withColumn(
            "day", utc_day(col("received_at"))
        ),
        "verdicts",
    )
    sampled_df = top_k_per_group(
        eligible_df,
        strata_cols,
        [shuffle_key(col("post_id")), col("post_id")],
        n_per_stratum,
    )
    weight = col("count") / count("*").over(Window.partitionBy(*strata_cols))
    weighted_df = sampled_df.join(
        eligible_df.groupBy(*strata_cols).count(), strata_cols
    ).withColumn("weight", weight)
    with_text_df = posts.join(
        broadcast_if_small(materialize(weighted_df, "sample")),
        ["post_id", "received_at"],
    )
    return with_text_df.select(
        "post_id", "day", "predicted", col("value").alias("text"), "weight"
    ).distinct()


def filter_binary_labels(sheet: DataFrame) -> DataFrame:
    """Keep the rows manually labelled negative or positive, since the models have no neutral class."""
    return sheet.filter(col("hand").isin(*TWO_CLASSES))
