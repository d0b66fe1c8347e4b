"""Top-k selection, overall or per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_overall(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Only ``k`` rows per task reach the final ranking."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark's window group limit keeps ``k`` rows per group in each task before the shuffle, so large groups do
    not cause skew. It only applies up to a configured ``k``; above that, a salted first pass limits the rows.
    """

    def select_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        ranked = candidates.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(col("rank") <= k)

    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_KEY)):
        salted = df.withColumn("share", pmod(xxhash64(*df.columns), lit(256)))
        df = select_top_k(salted, *group_cols, "share").drop("share", "rank")
    return select_top_k(df, *group_cols)


def with_range_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows evenly by ``order_by`` and add the partition ID as ``slice``.

    A window over ``(key, slice)`` spreads a hot key across tasks; a second window then combines the
    per-partition aggregates. Range boundaries come from sampling, so evaluate the result only once.
    """
    return df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
