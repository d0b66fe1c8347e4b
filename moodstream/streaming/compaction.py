"""Compact the scoring stream's small CSV files into a Parquet table partitioned by day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from moodstream.execution import create_local_df
from moodstream.functions.times import utc_day
from moodstream.sources import csv_files, feeds
from moodstream.sources.versioned import VersionedTable
from moodstream.streaming import runtime, scoring

TABLE_SCHEMA = (
    "day date, post_id bigint, received_at timestamp, value string, predicted double"
)
SETTLED_BYTES = 1 << 30


def compact(spark: SparkSession, scored: str, table: str) -> None:
    """Incrementally load completed files from the scoring output directory ``scored`` into ``table``.

    The CSV directory is never modified. It is streamed with a separate checkpoint, so each file is ingested once
    while scoring continues. Each batch is committed atomically. New rows are compacted with earlier ones until
    a part reaches ``SETTLED_BYTES``, so the file count scales with table size rather than run frequency.
    Rows without an arrival time fall back to ``scored_at``.
    """
    reader = spark.readStream.options(
        **csv_files.READ_OPTIONS, maxBytesPerTrigger=feeds.MAX_BATCH_BYTES
    )
    rows = reader.csv(runtime.rows_path(scored), scoring.FEED_SCHEMA)
    arrival = coalesce("received_at", "scored_at")
    dated_df = rows.select(
        utc_day(arrival).alias("day"),
        "post_id",
        arrival.alias("received_at"),
        "value",
        "predicted",
    )
    target = _table(spark, table)
    handler = runtime.make_idempotent_handler(
        target.note, partial(target.upsert, settled_bytes=SETTLED_BYTES)
    )
    runtime.await_all(
        [
            runtime.start(
                spark,
                dated_df.writeStream.foreachBatch(handler),
                table,
                runtime.AVAILABLE_NOW_TRIGGER,
            )
        ]
    )


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """Read all compacted rows. Filters on ``day`` benefit from partition pruning."""
    compacted_table = _table(spark, table)
    return (
        compacted_table.read()
        if compacted_table.note()
        else create_local_df(spark, [], TABLE_SCHEMA)
    )


def _table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, partition_by=["day"])
