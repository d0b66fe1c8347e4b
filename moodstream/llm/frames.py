"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

FILTER_WORDS = 1 << 19
FILTER_PROBES = 4


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def unused_name(existing_names: Iterable[str], name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with ``existing_names``, ignoring case."""
    lowercase_names = {column.lower() for column in existing_names}
    while name.lower() in lowercase_names:
        name = f"_{name}"
    return name


def total_bytes(rows: DataFrame, column: str) -> int:
    """Return the size of a text column in bytes, with a small per-row overhead so that empty texts still count."""
    return (
        rows.agg(
            F.sum(coalesce(octet_length(column), lit(0)).cast("long") + 64)
        ).first()[0]
        or 0
    )


def group_count(rows: DataFrame, column: str, group_bytes: int) -> int:
    """Return the number of groups needed to split ``rows`` randomly into about ``group_bytes`` per group."""
    return max(1, math.ceil(total_bytes(rows, column) / group_bytes))


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash ``keys`` to a pseudorandom bucket number that is deterministic across task retries."""
    return pmod(xxhash64(*keys), n_buckets).cast("int")


def filter_bits(key_hash: Column) -> Column:
    """Return the bitmask a 64-bit hash sets in its word of a blocked Bloom filter. Low hash bits select the word."""
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, 58 - 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(FILTER_PROBES)
    )
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in positions),
    )


def bloom_semi_join(rows: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``lookup_keys``, plus some false positives, to reduce a later join's shuffle.

    Only a Bloom filter of at most ``FILTER_WORDS`` words is broadcast. With many millions of lookup keys the
    filter saturates and all rows pass.
    """
    return rows.join(*_bloom_test(rows, key, lookup_keys), "left_semi")


def bloom_anti_join(rows: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` filters out."""
    return rows.join(*_bloom_test(rows, key, lookup_keys), "left_anti")


def with_bloom_match(
    rows: DataFrame, key: str, lookup_keys: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``bloom_semi_join`` would keep each row."""
    bloom, condition = _bloom_test(rows, key, lookup_keys)
    return rows.join(bloom, condition, "left").select(
        *rows.columns, col(bloom.columns[0]).isNotNull().alias(name)
    )


def _bloom_test(
    rows: DataFrame, key: str, lookup_keys: DataFrame
) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(col(key).cast(lookup_keys.schema[key].dataType))
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bitmask = filter_bits(key_hash)
    word_col, bits_col = (
        unused_name(rows.columns, name) for name in ("filter_word", "filter_bits")
    )
    bloom = lookup_keys.groupBy(word_index.alias(word_col)).agg(
        bit_or(bitmask).alias(bits_col)
    )
    return broadcast(bloom), (word_index == col(word_col)) & (
        bitmask.bitwiseAND(col(bits_col)) == bitmask
    )
