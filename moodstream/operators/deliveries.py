"""Deduplicate a feed that may deliver the same post several times, possibly with edits.

Rows with the same ``post_id`` and ``received_at`` are assumed to be identical. Partial aggregation runs
first, so a post delivered millions of times contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by


def get_first_deliveries(posts: DataFrame) -> DataFrame:
    """Return the earliest delivery of each post."""
    return _deduplicate_posts(posts, F.min, min_by)


def latest_deliveries(posts: DataFrame) -> DataFrame:
    """Return the latest delivery of each post."""
    return _deduplicate_posts(posts, F.max, max_by)


def _deduplicate_posts(
    posts: DataFrame, agg_fn: Callable[..., Column], agg_by_fn: Callable[..., Column]
) -> DataFrame:
    value_cols = [
        name for name in posts.columns if name not in ("post_id", "received_at")
    ]
    return posts.groupBy("post_id").agg(
        agg_fn("received_at").alias("received_at"),
        *(agg_by_fn(name, "received_at").alias(name) for name in value_cols),
    )
