"""Shared streaming utilities: triggers, checkpoints, state store configuration and exactly-once writes."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodstream.session import settings
from moodstream.sources.folders import Folder

Trigger = Mapping[str, Any]


def processing_time_trigger(seconds: float) -> Trigger:
    """Return a trigger that starts a micro-batch at the given interval."""
    return {"processingTime": f"{int(seconds * 1000)} milliseconds"}


DEFAULT_TRIGGER = processing_time_trigger(0)
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# State grows with the input, so keep it on disk in RocksDB unless the session configures its own state store.
_ROCKSDB_STATE_CONF = {
    STATE_STORE_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger: Trigger,
    emits_on_watermark: bool = False,
) -> StreamingQuery:
    """Start a query with its checkpoint under ``output``.

    By default, Spark runs a no-data micro-batch when the watermark advances. Only queries that set
    ``emits_on_watermark`` need it; the others evict expired state in the next batch with data.
    """
    options = {_NO_DATA_BATCHES_KEY: emits_on_watermark}
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        options.update(_ROCKSDB_STATE_CONF)
    with settings(spark, options):
        return (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def rows_path(output: str) -> str:
    return f"{output}/rows"


def append_rows(
    rows: DataFrame,
    output: str,
    trigger: Trigger,
    file_format: str = "parquet",
    **options: object,
) -> StreamingQuery:
    """Append a stream to a file sink. The sink's metadata log guarantees exactly-once output."""
    writer = rows.writeStream.format(file_format).options(
        **options, path=rows_path(output)
    )
    return start(rows.sparkSession, writer, output, trigger)


def append_batches(
    rows: DataFrame,
    transform: Callable[[DataFrame], Iterable[DataFrame]],
    output: str,
    trigger: Trigger,
    file_format: str = "parquet",
    emits_on_watermark: bool = False,
    **options: object,
) -> StreamingQuery:
    """Apply ``transform`` to each batch and write the resulting DataFrames to a ``batch_id`` partition.

    Output goes to a staging directory that is renamed on completion, and a retried batch skips the write
    if its partition exists. Readers therefore see only complete batches, with no duplicates.
    """
    folder = Folder(rows.sparkSession, rows_path(output))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if folder.has(partition_dir := f"batch_id={batch_id}"):
            return _force_state_update(batch_df)
        staging_dir = f"_{uuid.uuid4().hex}"
        for output_df in transform(batch_df):
            output_df.write.format(file_format).options(**options).mode("append").save(
                f"{folder.path}/{staging_dir}"
            )
        folder.move(staging_dir, partition_dir)

    folder.create()
    return start(
        rows.sparkSession,
        rows.writeStream.foreachBatch(write_batch),
        output,
        trigger,
        emits_on_watermark,
    )


def read_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the Parquet output of ``append_rows`` or ``append_batches``."""
    df = spark.read.schema(schema).parquet(rows_path(output))
    return df.select(*(field.split()[0] for field in schema.split(",")))


def make_idempotent_handler(
    get_commit_metadata: Callable[[], Mapping[str, Any]],
    process_batch: Callable[[DataFrame, dict[str, Any]], None],
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that skips a retried batch whose result is already committed.

    ``process_batch`` must commit the metadata it receives atomically with its result.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_batch_id = get_commit_metadata().get("batch_id", -1)
        if batch_id > committed_batch_id:
            process_batch(batch_df, {"batch_id": batch_id})
        elif batch_id == committed_batch_id:
            _force_state_update(batch_df)
        else:
            raise RuntimeError(
                f"The output holds batch {committed_batch_id} but the checkpoint is at {batch_id}."
            )

    return handle_batch


@contextmanager
def stopped_on_error(query: StreamingQuery) -> Iterator[None]:
    """Stop ``query`` if the block raises, so a multi-query job is never left partially running."""
    try:
        yield
    except BaseException:
        query.stop()
        raise


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.05) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    try:
        while True:
            active_queries = [query for query in queries if query.isActive]
            for query in queries:
                if query.exception() is not None:
                    raise query.exception()
            if not active_queries:
                return
            time.sleep(poll_seconds)
    finally:
        for query in queries:
            query.stop()


def _force_state_update(batch_df: DataFrame) -> None:
    """Run an already committed batch against the ``noop`` sink so that Spark still updates its state store."""
    batch_df.write.format("noop").mode("append").save()
