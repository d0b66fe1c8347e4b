"""Queries that evaluate predictions against manual labels and read or write the label files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodstream.execution import repartition_scan
from moodstream.jobs import audits, loading, reviews
from moodstream.operators import metrics
from moodstream.session import create_scratch_dir
from moodstream.sources.csv_records import AUDIT_LAYOUT, CORPUS_LAYOUT
from moodstream.sources.tables import Tables


def scan_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw corpus files and return every record with its status, including quarantined records."""
    return _load_records(
        repartition_scan(Tables(spark, data_dir).read("corpus_lines")), CORPUS_LAYOUT
    )


def scan_audit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw audit files and return every record with its status, including quarantined records."""
    return _load_records(
        repartition_scan(Tables(spark, data_dir).read("audit_lines")), AUDIT_LAYOUT
    )


def audit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted F1 of the logged predictions in the raw audit files."""
    return audits.audit_lines(
        repartition_scan(Tables(spark, data_dir).read("audit_lines"))
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted F1, precision and recall of the logged predictions."""
    scores = metrics.weighted_scores(
        Tables(spark, data_dir).read("audit_sheet"), "hand", "pred"
    )
    return scores.select(
        "n_used", "n_skipped", "weighted_f1", "weighted_precision", "weighted_recall"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of manual labels and logged predictions."""
    matrix = metrics.confusion_matrix(
        Tables(spark, data_dir).read("audit_sheet"), "hand", "pred"
    )
    return matrix.withColumnRenamed("share", "share_of_hand")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audit metrics per class, which exposes classes that are never predicted."""
    return metrics.class_scores(
        Tables(spark, data_dir).read("audit_sheet"), "hand", "pred"
    )


def audit_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audit metrics for each day of the feed to detect model degradation."""
    tables = Tables(spark, data_dir)
    return audits.audit_by_day(tables.read("audit_sheet"), tables.read("posts"))


def audit_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 and ROC AUC for every published model on the manually labelled posts."""
    tables = Tables(spark, data_dir)
    return audits.audit_models(tables.audit_sheet(), tables.catalog())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's precision and recall on the manual labels across decision thresholds."""
    tables = Tables(spark, data_dir)
    return audits.sweep_threshold(tables.audit_sheet(), tables.current_model())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample for manual labelling: 50 posts per day and predicted class."""
    tables = Tables(spark, data_dir)
    return audits.draw_stratified_sample(tables.posts(), tables.current_model())


def capture_audit_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored feed as daily CSV sheets for manual labelling and read them back."""
    tables = Tables(spark, data_dir)
    path = create_scratch_dir(spark, "sheets")
    audits.write_sheets(tables.posts(), tables.current_model(), path)
    return audits.read_sheets(spark, path)


def reconcile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audited post's resolved label or dispute status, with overall inter-annotator agreement."""
    result = reviews.reconcile(
        Tables(spark, data_dir).read("audit_sheet"),
        create_scratch_dir(spark, "reconciled"),
    )
    agreement = lit(result.agreement).cast("double").alias("agreement")
    return result.posts.select("post_id", "n_reviews", "label", "status", agreement)


def corrected_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily negative, positive and neutral shares, corrected using manual labels, with error estimates."""
    tables = Tables(spark, data_dir)
    return reviews.estimate_class_proportions(
        tables.posts(), tables.read("audit_sheet"), tables.current_model()
    )


def _load_records(lines: DataFrame, layout: dict[str, str]) -> DataFrame:
    result = loading.load_lines(
        lines, layout, f"{create_scratch_dir(lines.sparkSession, 'loaded')}/tables"
    )
    return result.records.unionByName(result.quarantine.drop("line"))
