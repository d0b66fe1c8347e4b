"""Strict parsing and per-record validation of external CSV files with one record per line.

Spark's built-in reader silently repairs malformed quoting and does not report a record's source location.
This parser keeps each record's file and line number, and assigns a ``status``:

- ``ok``: the field count matches the schema and all numeric fields are non-null;
- ``partial``: correctly quoted, but with missing or extra fields or an invalid number;
- ``broken``: a quoted field is unclosed or followed by unexpected text. All fields are null.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    substr,
    trim,
    when,
)

from moodstream.execution import broadcast_if_small, materialize, with_column_once
from moodstream.functions.numbers import is_finite

# Field names and types, in file order.
CORPUS_LAYOUT = {"id": "double", "class": "double", "text": "string"}
AUDIT_LAYOUT = {"text": "string", "pred": "double", "hand": "double"}

# Matches a comma and one well-formed field, anchored to the end of the previous match.
_NEXT_FIELD = r'\G,("(?:[^"]++|"")*+"|(?!")[^,]*+)(?=,|\z)'
_DECIMAL = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_decimal(field: Column) -> Column:
    """Parse a finite decimal literal, or return null. A plain cast would also accept ``NaN`` and ``1d``."""
    value = field.try_cast("double")
    return when(field.rlike(_DECIMAL) & is_finite(value), value)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` as ``file_id`` (the file path), ``line_no`` (1-based) and ``line``.

    Large files are read in parallel blocks. Line numbers are derived from the row counts of preceding blocks,
    without shuffling the lines or requiring one task per file. The lines are materialised first because Spark's
    input splits depend on the number of cores, so a second scan could produce different block boundaries.
    """
    raw_lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    lines = materialize(raw_lines, "lines")
    block_stats = lines.groupBy("file_id", "block").agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    n_preceding_lines = F.sum("n").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - col("n")
    offsets = block_stats.select(
        "file_id", "block", (n_preceding_lines - col("first") + 1).alias("offset")
    )
    with_offsets = lines.join(
        broadcast_if_small(materialize(offsets, "line-offsets")), ["file_id", "block"]
    )
    return with_offsets.select(
        "file_id", (col("position") + col("offset")).alias("line_no"), "line"
    )


def parse_records(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse each line into the ``schema`` columns and add a ``status``, dropping headers and blank lines."""
    line = col("line")
    records = lines.filter((col("line_no") != 1) & (trim(line) != ""))
    matches = regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD), 1)
    is_full_match = array_join("fields", ",") == line
    parsed = with_column_once(records, "fields", matches).withColumn(
        "fields", when(is_full_match, col("fields"))
    )

    unquoted = parsed.withColumns(
        {name: _unquote(get("fields", index)) for index, name in enumerate(schema)}
    )
    numeric_columns = [
        name for name, data_type in schema.items() if data_type == "double"
    ]
    typed = unquoted.withColumns(
        {name: parse_decimal(col(name)) for name in numeric_columns}
    )
    is_valid = reduce(
        and_,
        (col(name).isNotNull() for name in numeric_columns),
        size("fields") == len(schema),
    )
    status = (
        when(col("fields").isNull(), "broken").when(is_valid, "ok").otherwise("partial")
    )
    return typed.withColumn("status", status).drop("fields")


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
