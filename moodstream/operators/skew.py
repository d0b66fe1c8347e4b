"""Helpers for joins on skewed keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

MAX_BROADCAST_BYTES = 32 << 20


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` while keeping a downstream join eligible for skew join optimization.

    Spark only splits skewed partitions when both sides are shuffled for the join. Grouping by a struct
    prevents it from reusing the aggregate's partitioning and skipping that shuffle.
    """
    return (
        df.groupBy(struct(key).alias(key))
        .agg(*aggregates)
        .withColumn(key, col(key)[key])
    )


@dataclass(frozen=True)
class SkewAwareLookup:
    """Joins a lookup table of any size, using a broadcast join for frequent keys and a shuffle join for the rest."""

    is_frequent: Column
    has_rare_keys: bool

    @classmethod
    def of(
        cls,
        lookup_df: DataFrame,
        count_col: str,
        row_bytes: Column,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ) -> SkewAwareLookup:
        """Split a materialized lookup table with one row per key, using the key frequencies in ``count_col``.

        A key is frequent if its fraction of the total count exceeds the fraction of ``max_bytes`` its row occupies.
        The count fractions sum to one, so the broadcast stays under ``max_bytes`` for any table, and no
        remaining key is frequent enough to skew a shuffle.
        """
        total_count, min_count_per_byte = lookup_df.agg(
            F.sum(count_col), F.min(col(count_col) / row_bytes)
        ).first()
        threshold = (total_count or 0) / max_bytes
        return cls(
            col(count_col) / row_bytes > threshold,
            min_count_per_byte is not None and min_count_per_byte <= threshold,
        )

    def attach(
        self,
        df: DataFrame,
        join_keys: Mapping[str, str],
        lookup_df: DataFrame,
        key: str,
        value: str,
    ) -> DataFrame:
        """For each ``output_col: join_key`` in ``join_keys``, join on the lookup's ``key`` and add its ``value``.

        ``lookup_df`` must contain the counts it was split by, and no null values. Unmatched rows are dropped. If
        there are rare keys, each join key doubles the number of scans of ``df``, so it should be cheap to read.
        """
        frequent, rare = (
            lookup_df.filter(cond).select(key, value)
            for cond in (self.is_frequent, ~self.is_frequent)
        )
        for output_col, join_key in join_keys.items():
            df = df.join(
                broadcast(frequent.toDF(join_key, output_col)), join_key, "left"
            )
        for output_col, join_key in join_keys.items():
            matched = df.filter(col(output_col).isNotNull())
            if self.has_rare_keys:
                unmatched = df.filter(col(output_col).isNull()).drop(output_col)
                matched = matched.unionByName(
                    unmatched.join(rare.toDF(join_key, output_col), join_key)
                )
            df = matched
        return df
