"""Streaming jobs that ingest and store the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from moodstream.streaming import runtime
from moodstream.streaming.runtime import DEFAULT_TRIGGER, Trigger


def start_line_ingestion(
    lines: DataFrame, output: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Store every line of a text stream exactly once."""
    return runtime.append_rows(lines.select("value"), output, trigger)


def read_stored_lines(spark: SparkSession, output: str) -> DataFrame:
    return runtime.read_rows(spark, output, "value string")


def start_landing(
    lines: DataFrame,
    landing_dir: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Copy a non-replayable source, such as a socket, to replayable text files in ``landing_dir``.

    Downstream jobs then all see the same lines and can resume. Offsets do not carry over between
    connections, so give each its own ``checkpoint``; all of them append to the same directory.
    """
    spark = lines.sparkSession
    writer = lines.writeStream.foreachBatch(
        lambda batch_df, _: batch_df.write.mode("append").text(landing_dir)
    )
    return runtime.start(spark, writer, checkpoint, trigger)


def start_stamping(
    posts: DataFrame, output: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Record the batch ID and processing time of each delivery.

    Spark sets and logs the timestamp when it plans a batch, so a retried batch keeps the same value.
    All rows in a batch share the timestamp, so it cannot be used as a key.
    """
    timestamped_df = posts.select(
        "post_id", "received_at", current_timestamp().alias("batch_time")
    )
    return runtime.append_batches(
        timestamped_df, lambda batch_df: [batch_df], output, trigger
    )


def read_batch_timestamps(spark: SparkSession, output: str) -> DataFrame:
    schema = (
        "post_id bigint, received_at timestamp, batch_id bigint, batch_time timestamp"
    )
    return runtime.read_rows(spark, output, schema)
