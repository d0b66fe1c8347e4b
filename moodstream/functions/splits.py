"""Deterministic splits and samples. A row's assignment depends only on its key, not on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, floor, lit, md5, substring

SEED = 42
N_BUCKETS = 100
TRAIN_PERCENT = 80


def shuffle_key(key: Column, seed: int = SEED) -> Column:
    """Hash ``key`` into a pseudo-random sort key that is reproducible across runs and SQL engines."""
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def split_bucket(key: Column, seed: int = SEED) -> Column:
    """Hash ``key`` into a uniformly distributed bucket from 0 to 99."""
    return (
        conv(substring(shuffle_key(key, seed), 1, 8), 16, 10).cast("long") % N_BUCKETS
    ).cast("int")


def is_training(
    key: Column, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    return split_bucket(key, seed) < train_percent


def fold_number(key: Column, n_folds: int, seed: int = SEED) -> Column:
    """Return the zero-based cross-validation fold. Each fold is a contiguous range of buckets."""
    return floor(split_bucket(key, seed) * n_folds / N_BUCKETS).cast("int")
