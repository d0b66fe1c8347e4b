"""Row-level array functions that require no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    array_remove,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def occurrences(values: Column, value: Column) -> Column:
    """Count the occurrences of ``value`` in ``values``. For unbounded cardinality, use ``value_counts``."""
    return size(values) - size(array_remove(values, value))


def value_counts(values: Column) -> Column:
    """Return a ``(value, count)`` struct for each distinct element, in ascending order of value.

    Run-length encoding the sorted array avoids quadratic time on texts with thousands of words.
    """

    def run_length_encode(sorted_values: Column) -> Column:
        def get_run_end(value: Column, index: Column) -> Column:
            return when(~value.eqNullSafe(get(sorted_values, index + 1)), index)

        def build_run_structs(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda run_end, run_index: struct(
                    get(sorted_values, run_end).alias("value"),
                    (run_end - coalesce(get(run_ends, run_index - 1), lit(-1))).alias(
                        "count"
                    ),
                ),
            )

        return bind(
            array_compact(transform(sorted_values, get_run_end)), build_run_structs
        )

    return bind(sort_array(values), run_length_encode)


def index_of_max(values: Column) -> Column:
    """Return the zero-based index of the maximum element (argmax), choosing the first on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")
