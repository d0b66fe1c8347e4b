"""Streaming hourly counts of positive and negative posts, by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    min_by,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.times import MICROS_PER_MINUTE, utc_hour
from moodstream.models.linear import LinearModel
from moodstream.operators.sentiment import with_prediction
from moodstream.sources.tables import SCHEMAS
from moodstream.sources.versioned import VersionedTable
from moodstream.streaming import runtime
from moodstream.streaming.runtime import DEFAULT_TRIGGER, Trigger


def start_hourly_sentiment(
    posts: DataFrame,
    model: LinearModel,
    output: str,
    max_delay_minutes: int = 60,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Deduplicate posts, keeping the first delivery, and count them by sentiment and ``posted_at`` hour.

    Input must be ordered by ``received_at``. Rows whose two timestamps differ by more than
    ``max_delay_minutes``, or that lack either one, are quarantined in ``output/set_aside``. This bounds how
    late a duplicate can arrive, so deduplication state expires after three times the delay. Counts are
    updated incrementally, so the table includes the current hour without waiting for its window to close.
    """
    spark = posts.sparkSession
    delay = F.abs(unix_micros("received_at") - unix_micros("posted_at"))
    is_on_time = coalesce(delay <= max_delay_minutes * MICROS_PER_MINUTE, lit(False))

    scored_df = with_prediction(posts.filter(is_on_time), model).withColumn(
        "seen_at", current_timestamp()
    )
    deduplicated_df = (
        scored_df.withWatermark("posted_at", f"{3 * max_delay_minutes + 1} minutes")
        .groupBy("post_id", "posted_at")
        .agg(
            min_by("predicted", "received_at").alias("predicted"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )
    )
    table = _hourly_counts_table(spark, output)

    def upsert_counts(batch_df: DataFrame, metadata: dict) -> None:
        new_posts = batch_df.filter(col("is_new") & col("predicted").isNotNull())
        positive = col("predicted").cast("bigint")
        table.upsert(
            new_posts.select(
                utc_hour(col("posted_at")).alias("window_start"),
                positive.alias("n_positive"),
                (1 - positive).alias("n_negative"),
            ),
            metadata,
        )

    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        runtime.make_idempotent_handler(table.note, upsert_counts)
    )
    counts_query = runtime.start(spark, writer, f"{output}/counts", trigger)
    with runtime.stopped_on_error(counts_query):
        return [
            counts_query,
            runtime.append_rows(
                posts.filter(~is_on_time), f"{output}/set_aside", trigger
            ),
        ]


def read_hourly_sentiment(spark: SparkSession, output: str) -> DataFrame:
    return _hourly_counts_table(spark, output).read()


def read_quarantined(spark: SparkSession, output: str) -> DataFrame:
    return runtime.read_rows(spark, f"{output}/set_aside", SCHEMAS["posts"])


def _hourly_counts_table(spark: SparkSession, output: str) -> VersionedTable:
    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in ("n_positive", "n_negative"))
        )

    return VersionedTable(spark, f"{output}/counts/table", sum_counts)
