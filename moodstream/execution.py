"""Helpers for partitioning, caching, materializing and collecting DataFrames."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, broadcast, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodstream.session import create_scratch_dir, settings
from moodstream.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MIN_TASK_BYTES = 256 << 10
MIN_SPLIT_BYTES = 4 << 20
MAX_TASK_BYTES = 128 << 20
MAX_BROADCAST_ROWS = 500_000
RELEASE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class TooManyRowsError(ValueError):
    """Raised when data that must fit in a single process exceeds its row limit."""


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a task count for ``n_bytes`` of text that uses all cores, subject to the task size limits."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES)
    return max(1, parallelism, math.ceil(n_bytes / MAX_TASK_BYTES))


def repartition_scan(scan_df: DataFrame, splittable: bool = True) -> DataFrame:
    """Repartition a scan if Spark would read it in too few tasks; otherwise return it unchanged.

    Cleaning text costs far more than shuffling it. A few megabytes, or a few large files that are not
    ``splittable``, would leave most cores idle for most of the job.
    """
    n_bytes = estimate_size_bytes(scan_df)
    n_tasks = task_count(scan_df.sparkSession, n_bytes)
    n_splits = (
        math.ceil(n_bytes / MIN_SPLIT_BYTES)
        if splittable
        else len(scan_df.inputFiles())
    )
    return scan_df.repartition(n_tasks) if n_tasks >= 2 * max(1, n_splits) else scan_df


def with_column_once(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream filters.

    Catalyst inlines a regular column's expression into each filter on it, but does not inline generators.
    """
    return rows.withColumn(col_name, explode(array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back to truncate the lineage.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs enough disk space for
    its largest step.
    """
    return _write_and_read(rows, f"{create_scratch_dir(rows.sparkSession, label)}/rows")


class ScratchTables:
    """A callable that works like ``materialize`` and tracks the tables it writes for later cleanup."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, create_scratch_dir(spark, label))
        self._tables: dict[str, DataFrame] = {}

    def __call__(self, rows: DataFrame) -> DataFrame:
        name = uuid.uuid4().hex
        self._tables[name] = _write_and_read(rows, f"{self._folder.path}/{name}")
        return self._tables[name]

    @contextmanager
    def meanwhile(self, rows: DataFrame) -> Iterator[Future[DataFrame]]:
        """Materialize ``rows`` in a background thread. Exiting the context waits for the write to finish.

        Inputs shared by both threads must be cached or materialized. Catalyst evaluates expressions over local data
        during planning, and two threads that evaluate the same lambda function get each other's values.
        """
        spark = rows.sparkSession
        # Set the config around both threads, so neither restores the other's temporary value as the original.
        with settings(spark, RELEASE_SHUFFLE_FILES), ThreadPoolExecutor(1) as pool:
            yield pool.submit(inheritable_thread_target(spark)(self.__call__), rows)

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all scratch tables except ``retained_dfs`` to free disk space during a long job."""
        for name, table in list(self._tables.items()):
            if not any(table is retained_df for retained_df in retained_dfs):
                self._folder.discard(name)
                del self._tables[name]


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[ScratchTables]:
    """Yield a callable that works like ``materialize``, and delete its tables when the context exits."""
    store = ScratchTables(spark, label)
    try:
        yield store
    finally:
        store.keep_only()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with settings(rows.sparkSession, RELEASE_SHUFFLE_FILES):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and broadcast it if it is small; otherwise joins shuffle it."""
    return broadcast(df) if df.count() <= max_rows else df


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows``, or raise without collecting them all if there are more than ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise TooManyRowsError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently, so each can use the cores that the others leave idle."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
