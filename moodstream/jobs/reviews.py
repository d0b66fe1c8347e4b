"""Resolve repeated or conflicting manual labels to one per post, and estimate the feed's true class distribution.

A *review* is an audit sheet row with a ``post_id`` and a ``hand`` of 0, 1 or 2. Reviews are not deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from moodstream.execution import materialize
from moodstream.functions.arrays import index_of_max, occurrences
from moodstream.functions.times import utc_day
from moodstream.models.learners import THREE_CLASSES
from moodstream.models.linear import LinearModel
from moodstream.operators.deliveries import get_first_deliveries
from moodstream.operators.sentiment import with_prediction
from moodstream.sources import csv_files

DISPUTED_SCHEMA = "post_id bigint, text string, pred double, hand double"
_CLASSES = range(len(THREE_CLASSES))


@dataclass(frozen=True)
class Reconciliation:
    """The results of ``resolve_labels`` (``posts``) and ``reviewer_agreement`` (``agreement``)."""

    posts: DataFrame
    agreement: float | None


def resolve_labels(audit_sheet: DataFrame) -> DataFrame:
    """Return ``post_id, votes, n_reviews, label, status`` for each post; ``votes`` holds the count per class.

    A post is ``settled`` if one class has more reviews than any other, and that class is its ``label``. Otherwise it
    is ``disputed``, or ``unreviewed`` if it has no reviews.
    """
    vote_counts = array(
        *(count_if(col("hand") == label) for label in THREE_CLASSES)
    ).alias("votes")
    posts = (
        audit_sheet.filter(col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(vote_counts)
    )
    votes = col("votes")
    n_reviews = sum(votes[index] for index in _CLASSES)
    label = when(
        occurrences(votes, array_max(votes)) == 1, index_of_max(votes).cast("double")
    )
    status = (
        when(n_reviews == 0, "unreviewed")
        .when(label.isNotNull(), "settled")
        .otherwise("disputed")
    )
    return posts.withColumns({"n_reviews": n_reviews, "label": label, "status": status})


def reviewer_agreement(posts: DataFrame) -> float | None:
    """Compute Krippendorff's nominal alpha over the posts from ``resolve_labels`` with two or more reviews.

    Alpha is 1 for perfect agreement and 0 for chance-level agreement. Returns None if those reviews
    contain fewer than two classes, since alpha is then undefined.
    """
    n_reviews = col("n_reviews").cast("double")
    votes = [col("votes")[index] for index in _CLASSES]
    disagreeing_pairs = sum(count * (n_reviews - count) for count in votes)
    totals = (
        posts.filter(n_reviews >= 2)
        .agg(F.sum(disagreeing_pairs / (n_reviews - 1)), *map(F.sum, votes))
        .first()
    )
    observed, *class_totals = (total or 0 for total in totals)
    n_total = sum(class_totals)
    expected = sum(count * (n_total - count) for count in class_totals)
    return 1 - (n_total - 1) * observed / expected if expected else None


def reconcile(audit_sheet: DataFrame, path: str) -> Reconciliation:
    """Write settled posts to a new ``labels`` table under ``path``, and disputed posts to a ``disputed`` CSV sheet.

    The CSV has one row per disputed post, with an empty ``hand`` for another review. If a post's captured texts
    differ, the one that sorts last is used. The input reviews are not modified.
    """
    posts = materialize(resolve_labels(audit_sheet), "reviews")
    posts.filter(col("status") == "settled").select(
        "post_id", "label", "n_reviews"
    ).write.parquet(f"{path}/labels")
    disputed_reviews = audit_sheet.join(
        posts.filter(col("status") == "disputed"), "post_id", "left_semi"
    )
    disputed = disputed_reviews.groupBy("post_id").agg(
        F.max(struct("text", "pred")).alias("capture")
    )
    blank_sheet = disputed.select(
        "post_id", "capture.*", lit(None).cast("double").alias("hand")
    )
    blank_sheet.write.options(**csv_files.WRITE_OPTIONS, header=True).csv(
        f"{path}/disputed"
    )
    return Reconciliation(posts, reviewer_agreement(posts))


def read_disputed(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet written by ``reconcile``. Once labelled, its rows can be appended to the reviews."""
    return csv_files.read_csv(spark, f"{path}/disputed", DISPUTED_SCHEMA, header=True)


def estimate_class_proportions(
    posts: DataFrame, audit_sheet: DataFrame, model: LinearModel
) -> DataFrame:
    """Estimate the daily proportion of each ``class``, both as predicted and as corrected by manual labels.

    The model has no neutral class and misclassifies in both directions, so ``raw_share`` is biased. Labelled posts are
    treated as a sample stratified by prediction, which gives ``corrected_share`` and its ``std_error``. These are null
    unless every stratum present that day has at least one or two labels, respectively.

    Posts are deduplicated to their first delivery, and excluded if that delivery has no tokens.
    """
    predictions = get_first_deliveries(
        with_prediction(posts, model).select("post_id", "received_at", "predicted")
    )
    labelled = predictions.filter(col("predicted").isNotNull()).join(
        resolve_labels(audit_sheet), "post_id", "left"
    )
    strata = labelled.groupBy(
        utc_day(col("received_at")).alias("day"), "predicted"
    ).agg(
        F.count("*").alias("size"),
        F.count("label").alias("n_sampled"),
        array(*(count_if(col("label") == label) for label in THREE_CLASSES)).alias(
            "by_class"
        ),
    )
    cells = strata.select("*", posexplode("by_class").alias("class", "n_in_class"))
    size = col("size")
    n_sampled = col("n_sampled")
    n_posts = F.sum("size")
    share = try_divide("n_in_class", n_sampled)
    variance = try_divide(
        share * (1 - share) * size * (size - n_sampled), n_sampled - 1
    )

    def normalise_if_labelled(min_labels: int, estimate: Column) -> Column:
        return when(F.min(n_sampled) >= min_labels, estimate / n_posts)

    return cells.groupBy("day", col("class").cast("double").alias("class")).agg(
        n_posts.alias("n_posts"),
        F.sum(n_sampled).alias("n_labelled"),
        (
            F.sum(when(col("predicted") == col("class"), size).otherwise(0)) / n_posts
        ).alias("raw_share"),
        normalise_if_labelled(1, F.sum(size * share)).alias("corrected_share"),
        normalise_if_labelled(2, sqrt(F.sum(variance))).alias("std_error"),
    )
