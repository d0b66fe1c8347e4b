"""Backfill the prediction log after outages of the external scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    struct,
    unix_micros,
    when,
)

from moodstream.functions.times import period_number
from moodstream.models.learners import TWO_CLASSES
from moodstream.models.linear import LinearModel
from moodstream.operators.sentiment import with_prediction
from moodstream.sources.versioned import VersionedTable
from moodstream.streaming.verdicts import WAIT_MINUTES


def fill_missing_predictions(
    posts: DataFrame,
    prediction_log: DataFrame,
    model: LinearModel,
    wait_minutes: int = WAIT_MINUTES,
) -> DataFrame:
    """Return ``post_id, received_at, source, predicted`` for each delivery.

    ``source`` is ``log`` if a prediction of 0 or 1 was logged within ``wait_minutes`` (bounds inclusive); the earliest
    is used, with ties broken by the lower label. Otherwise it is ``rescored``, or ``tokenless`` if there are no tokens
    to score. Scoring every row before the join is cheaper than shuffling the texts.
    """
    scored = with_prediction(posts.select("post_id", "received_at", "value"), model)
    matches = _join_earliest_predictions(
        posts, prediction_log, wait_minutes * 60_000_000
    )
    logged = col("logged")
    rescored = col("predicted")
    source = (
        when(logged.isNotNull(), "log")
        .when(rescored.isNotNull(), "rescored")
        .otherwise("tokenless")
    )
    joined = scored.select("post_id", "received_at", "predicted").join(
        matches, ["post_id", "received_at"], "left"
    )
    predicted = coalesce(logged, rescored).alias("predicted")
    return joined.select("post_id", "received_at", source.alias("source"), predicted)


def write_completed_predictions(
    posts: DataFrame, prediction_log: DataFrame, model: LinearModel, path: str
) -> None:
    """Replace the table at ``path`` with the backfilled predictions. The old version stays readable during the write."""
    VersionedTable(posts.sparkSession, path).replace(
        fill_missing_predictions(posts, prediction_log, model), {}
    )


def read_completed_predictions(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path).read()


def _join_earliest_predictions(
    posts: DataFrame, prediction_log: DataFrame, wait_micros: int
) -> DataFrame:
    """Run a forward as-of join that avoids row explosion when a post is delivered and scored many times.

    Time is bucketed into periods of ``wait_micros``. Each prediction is assigned to its own period and the previous
    one, and each distinct delivery looks up the next prediction in its period.
    """
    deliveries = posts.select("post_id", col("received_at").alias("at")).distinct()
    deliveries = deliveries.withColumn("period", period_number(col("at"), wait_micros))
    valid = prediction_log.filter(col("predicted").isin(*TWO_CLASSES))
    predictions = valid.groupBy("post_id", col("scored_at").alias("at")).agg(
        F.min("predicted").alias("predicted")
    )
    scored_period = period_number(col("at"), wait_micros)
    periods = explode(array(scored_period - 1, scored_period)).alias("period")
    predictions = predictions.select(
        "post_id", "at", periods, struct("at", "predicted").alias("answer")
    )
    lookahead_window = Window.partitionBy("post_id", "period").orderBy(desc("at"))
    events = deliveries.unionByName(predictions, allowMissingColumns=True)
    events = events.withColumn("next", F.min("answer").over(lookahead_window))
    within_tolerance = unix_micros("next.at") - unix_micros("at") <= wait_micros
    return events.filter(col("answer").isNull() & within_tolerance).select(
        "post_id", col("at").alias("received_at"), col("next.predicted").alias("logged")
    )
