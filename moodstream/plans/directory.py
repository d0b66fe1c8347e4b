"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodstream.plans import (
    auditing,
    cleaning,
    features,
    live,
    scoring,
    training,
    word_reports,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            cleaning,
            word_reports,
            features,
            training,
            scoring,
            auditing,
            live,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
