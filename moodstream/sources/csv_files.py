"""Lossless CSV reading and writing that preserves quotes, leading and trailing whitespace, and line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodstream.execution import repartition_scan
from moodstream.sources.csv_records import parse_decimal

# RFC 4180 quoting. An explicit line separator stops the parser from normalising line breaks inside fields.
_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
READ_OPTIONS = {**_DIALECT, "multiLine": True}
# Multiline CSV files cannot be split across tasks on read, so cap the number of records per file.
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}


def read_csv(spark: SparkSession, path: str, schema: str, header: bool) -> DataFrame:
    """Read files written by this library, binding fields to ``schema`` by position."""
    return spark.read.options(**READ_OPTIONS, header=header).csv(path, schema)


def read_corpus(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a training corpus from CSV files with a header and the columns ``id``, ``class`` and ``text``.

    Invalid numbers become null and extra fields are dropped. IDs keep full precision because the train/test
    split depends on them. Disable ``multiline`` if no text contains a line break: large files are then parsed
    in parallel, and an unclosed quote corrupts only its own line.
    """
    # The files may have been edited manually, so accept any line ending.
    raw_df = spark.read.csv(
        path,
        "id string, class string, text string",
        header=True,
        escape='"',
        multiLine=multiline,
    )
    repartitioned_df = repartition_scan(raw_df, splittable=not multiline)
    return repartitioned_df.select(
        col("id").try_cast("decimal(38,0)").try_cast("bigint").alias("id"),
        parse_decimal(col("class")).alias("class"),
        "text",
    )


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Export labelled posts to a new directory in the format expected by ``read_corpus``."""
    corpus.select("id", "class", "text").write.options(
        **WRITE_OPTIONS, header=True
    ).csv(path)
