"""Min-max scaling of dense vectors to [0, 1], since naive Bayes requires non-negative features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    transform,
    try_divide,
    when,
)

from moodstream.execution import collect_bounded
from moodstream.functions.lookups import MAX_ENTRIES, constant_array
from moodstream.functions.numbers import is_finite


@dataclass(frozen=True)
class MinMaxScale:
    """A fitted scaler holding the minimum and maximum finite value of each dimension.

    Unlike MLlib's ``MinMaxScaler``, it accepts null elements and variable-length arrays, and it clips values
    outside the fitted range.
    """

    lows: tuple[float | None, ...]
    highs: tuple[float | None, ...]

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str) -> MinMaxScale:
        elements_df = df.select(
            posexplode_outer(vector_col).alias("dim", "element")
        ).filter(col("dim").isNotNull())
        finite_value = when(is_finite(col("element")), col("element").cast("double"))
        ranges_df = elements_df.groupBy("dim").agg(
            F.min(finite_value).alias("low"), F.max(finite_value).alias("high")
        )
        ranges = sorted(collect_bounded(ranges_df, MAX_ENTRIES, "dimensions"))
        return cls(tuple(row.low for row in ranges), tuple(row.high for row in ranges))

    def scale_element(self, element: Column, dim: Column) -> Column:
        """Scale an element to [0, 1], returning 0.5 for a constant dimension and null for a non-finite element."""
        low, high = (
            get(constant_array(bounds, "double"), dim)
            for bounds in (self.lows, self.highs)
        )
        scaled = coalesce(
            try_divide(element.cast("double") - low, high - low), lit(0.5)
        )
        return when(is_finite(element), least(greatest(scaled, lit(0.0)), lit(1.0)))

    def scale(self, vector: Column) -> Column:
        return transform(vector, lambda element, dim: self.scale_element(element, dim))
