"""Streaming sources. File sources can be replayed after a restart; socket sources cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Cap the micro-batch size to keep per-batch state and shuffle bounded when processing a backlog.
MAX_BATCH_BYTES = 64 << 30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first."""
    return _file_reader(spark, max_batch_bytes).schema(schema).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, max_batch_bytes: int | None = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from the text files in a directory as ``value``. Accepts LF, CR and CRLF line endings."""
    return _file_reader(spark, max_batch_bytes).text(path)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket as ``value``. Each query opens its own connection."""
    return spark.readStream.format("socket").options(host=host, port=port).load()


def _file_reader(spark: SparkSession, max_batch_bytes: int | None) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if max_batch_bytes is None
        else reader.option("maxBytesPerTrigger", max_batch_bytes)
    )
