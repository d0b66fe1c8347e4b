"""Replay stored rows through a streaming job, to backfill its outputs or test it before deployment."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from moodstream.execution import (
    MIN_TASK_BYTES,
    repartition_scan,
    estimate_size_bytes,
    task_count,
)
from moodstream.session import create_scratch_dir, settings
from moodstream.sources import feeds
from moodstream.sources.folders import Folder
from moodstream.streaming import runtime

MAX_REPLAY_BATCHES = 100

# A time-sorted table yields few files per chunk; small row groups let tasks read one file in parallel.
_ROW_GROUP_BYTES = 1 << 20


class Replay:
    """Replays stored tables through a job in chunks, range-partitioning each table by its sort column.

    The job processes each chunk as one batch and stops, like a scheduled job, then resumes from its
    checkpoint for the next. All tables are split at the same boundaries, the quantiles of the first table.
    Large inputs may be split into more than ``n_instalments`` chunks.
    """

    def __init__(self, *tables: tuple[DataFrame, str], n_instalments: int = 2):
        self.spark: SparkSession = tables[0][0].sparkSession
        self._tables = tables
        self._n_bytes = sum(estimate_size_bytes(df) for df, _ in tables)
        self._n_instalments = max(
            n_instalments,
            min(MAX_REPLAY_BATCHES, math.ceil(self._n_bytes / feeds.MAX_BATCH_BYTES)),
        )
        self._folder = Folder(self.spark, create_scratch_dir(self.spark, "replay"))
        self.output = f"{self._folder.path}/output"

    def feeds(self) -> list[DataFrame]:
        """Return one streaming DataFrame per table."""
        return [
            feeds.read_parquet_stream(
                self.spark,
                f"{self._folder.path}/feed-{table_idx}-*",
                df.schema,
                max_batch_bytes=None,
            )
            for table_idx, (df, _) in enumerate(self._tables)
        ]

    def run(
        self, start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]]
    ) -> str:
        """Run ``start_job(*feeds, output=..., trigger=...)`` on each chunk and return the output directory."""
        for _ in self.instalments():
            self.catch_up(start_job)
        return self.output

    def catch_up(
        self, start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]]
    ) -> None:
        """Run the job once on all data added to its sources since the last run."""
        with self.sized_session():
            queries = start_job(
                *self.feeds(), output=self.output, trigger=runtime.AVAILABLE_NOW_TRIGGER
            )
            runtime.await_all(queries if isinstance(queries, Sequence) else [queries])

    def instalments(self) -> Iterator[int]:
        """Move each chunk into the stream sources in turn and yield its index. Each table is staged only once."""
        boundaries = self._cuts()
        for table_idx, (df, sort_col) in enumerate(self._tables):
            boundary_flags = (
                coalesce(_sort_key(df, sort_col) > boundary, lit(False)).cast("int")
                for boundary in boundaries
            )
            chunk_id = sum(boundary_flags, lit(0))
            staging = (
                repartition_scan(df)
                .withColumn("instalment", chunk_id)
                .write.partitionBy("instalment")
            )
            staging.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                f"{self._folder.path}/waiting-{table_idx}"
            )
        for chunk_id in range(len(boundaries) + 1):
            for table_idx, (df, _) in enumerate(self._tables):
                staging = f"waiting-{table_idx}/instalment={chunk_id}"
                feed_dir = f"feed-{table_idx}-{chunk_id}"
                if not self._folder.move(staging, feed_dir):
                    df.limit(0).write.parquet(f"{self._folder.path}/{feed_dir}")
            yield chunk_id

    @contextmanager
    def sized_session(self) -> Iterator[None]:
        """Size state partitions to the input. The first run fixes their count, and AQE cannot coalesce them."""
        options = {
            "spark.sql.shuffle.partitions": task_count(self.spark, self._n_bytes),
            "spark.sql.files.openCostInBytes": MIN_TASK_BYTES,
        }
        with settings(self.spark, options):
            yield

    def _cuts(self) -> list[int]:
        """Return the inclusive upper bound of every chunk but the last. Null sort keys go in the first chunk."""
        df, sort_col = self._tables[0]
        probabilities = [i / self._n_instalments for i in range(1, self._n_instalments)]
        quantiles = (
            df.agg(
                percentile_approx(_sort_key(df, sort_col), probabilities, 1000)
            ).first()[0]
            if probabilities
            else None
        )
        return sorted(set(quantiles or []))


def _sort_key(df: DataFrame, sort_col: str) -> Column:
    return (
        unix_micros(sort_col)
        if isinstance(df.schema[sort_col].dataType, TimestampType)
        else col(sort_col)
    )
