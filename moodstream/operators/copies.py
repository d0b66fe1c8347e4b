"""Collapse duplicate rows into one row and a count, so that heavy duplication cannot skew an expensive step."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from moodstream.execution import cached

MAX_PACKED_ROWS = 250_000


def collapse_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows within each Arrow batch and store their counts in ``count_col``.

    Unlike ``groupBy``, this needs no shuffle or state, so it can run before a stream-stream join.
    Duplicates in different batches remain separate rows.
    """
    columns = df.columns

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                [*columns, count_col]
            ).to_batches()

    return df.mapInArrow(
        collapse_batches, StructType([*df.schema, StructField(count_col, LongType())])
    )


def pack_rows_by_key(
    df: DataFrame, keys: Sequence[str], count_col: str, max_rows: int = MAX_PACKED_ROWS
) -> DataFrame:
    """Group rows by ``keys`` within each partition, collecting each remaining column into an array.

    Duplicates are collapsed, with their counts in the ``count_col`` array. Each output row packs at most
    roughly ``max_rows`` input rows. Like ``collapse_duplicates``, this needs no shuffle or state.
    """
    columns = df.columns
    value_fields = [
        *(field for field in df.schema if field.name not in keys),
        StructField(count_col, LongType()),
    ]
    value_cols = [field.name for field in value_fields]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while True:
            buffer, n_buffered = [], 0
            while n_buffered < max_rows and (batch := next(batches, None)) is not None:
                buffer.append(batch)
                n_buffered += batch.num_rows
            if not buffer:
                return
            counts = (
                pa.Table.from_batches(buffer)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            collapsed = counts.select([*columns, "count_all"]).rename_columns(
                [*columns, count_col]
            )
            packed = collapsed.group_by(keys, use_threads=False).aggregate(
                [(name, "list") for name in value_cols]
            )
            ordered = packed.select([*keys, *(f"{name}_list" for name in value_cols)])
            yield from ordered.rename_columns([*keys, *value_cols]).to_batches()

    array_fields = (
        StructField(field.name, ArrayType(field.dataType)) for field in value_fields
    )
    return df.mapInArrow(
        pack_batches, StructType([*(df.schema[key] for key in keys), *array_fields])
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts into chunks and repartitioning to avoid skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = explode(
        sequence(lit(0).cast("bigint"), col(count_col) - 1, lit(chunk).cast("bigint"))
    )
    chunks = df.withColumn("chunk_start", offsets).repartition(n_partitions)
    return _repeat(chunks, least(col(count_col) - col("chunk_start"), lit(chunk))).drop(
        "chunk_start"
    )


def expand_duplicates(
    df: DataFrame, count_col: str, shuffle_threshold: int = 100
) -> Iterator[DataFrame]:
    """Yield ``df`` with its duplicates restored, while the input is cached. Only high-count rows are shuffled."""
    with cached(df):
        is_small = col(count_col) <= shuffle_threshold
        yield _repeat(df.filter(is_small), col(count_col)).union(
            repeat_rows(df.filter(~is_small), count_col)
        ).drop(count_col)


def _repeat(df: DataFrame, times: Column) -> DataFrame:
    return df.withColumn("copy", explode(array_repeat(lit(0), times.cast("int")))).drop(
        "copy"
    )
