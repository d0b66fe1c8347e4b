"""Arithmetic that is safe on dirty input and on very large counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and positive or negative infinity. Spark orders NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def to_decimal(count: Column) -> Column:
    """Cast a count to decimal so it can be multiplied without overflow or loss of precision."""
    return count.cast("decimal(19,0)")
