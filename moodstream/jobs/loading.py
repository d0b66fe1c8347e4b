"""Load raw CSV files into a typed table and quarantine invalid records for repair."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from moodstream.sources import csv_records


class LoadResult(NamedTuple):
    """Both tables have file ID, line number, the typed fields and ``status``; ``quarantine`` adds the raw ``line``."""

    records: DataFrame
    quarantine: DataFrame


def load_files(
    spark: SparkSession, path: str, schema: Mapping[str, str], output_path: str
) -> LoadResult:
    """Read the files under ``path`` and load them with ``load_lines``."""
    return load_lines(csv_records.read_lines(spark, path), schema, output_path)


def load_lines(
    lines: DataFrame, schema: Mapping[str, str], output_path: str
) -> LoadResult:
    """Write valid records to the ``table=records`` partition and all others to ``table=quarantine``.

    ``output_path`` must not exist. Both partitions are written in a single pass, then read back and returned.
    """
    is_valid = col("status") == "ok"
    routed = csv_records.parse_records(lines, schema).select(
        "file_id",
        "line_no",
        *schema,
        "status",
        when(~is_valid, col("line")).alias("line"),
        when(is_valid, "records").otherwise("quarantine").alias("table"),
    )
    routed.write.partitionBy("table").parquet(output_path)
    stored = lines.sparkSession.read.schema(routed.schema).parquet(output_path)
    return LoadResult(
        records=stored.filter(col("table") == "records").drop("table", "line"),
        quarantine=stored.filter(col("table") == "quarantine").drop("table"),
    )
