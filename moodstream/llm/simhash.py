"""128-bit SimHash fingerprints and pigeonhole blocking keys, computed using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    col,
    count,
    expr,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    xxhash64,
)

from moodstream.execution import with_column_once

N_BITS = 128
HALVES = ("low", "high")
NUMBER = "[0-9][0-9]*"  # Java regex search is faster when the first character class has no quantifier
MAX_BYTE_VOTES = (
    127  # Largest count that fits in the most significant byte of a signed sum
)


def simhashes(lines_df: DataFrame) -> DataFrame:
    """Return ``line, simhash`` for each row of ``lines_df(line, plain, n_words)``; the hash is a struct of ``HALVES``.

    Each distinct word has one vote per bit, so unrelated lines do not appear similar just because they repeat the
    same words. Digit sequences are normalized to ``0`` before hashing. A bit is set if more than half of the words
    vote for it. Long lines are counted in batches whose partial counts are summed in wider counters.
    """
    fits_in_byte = col("n_words") <= MAX_BYTE_VOTES
    short_counts_df = _count_votes_in_byte_lanes(lines_df.filter(fits_in_byte))
    long_counts_df = _widened(
        _count_votes_in_byte_lanes(
            lines_df.filter(~fits_in_byte), expr(f"position div {MAX_BYTE_VOTES}")
        )
    )
    return _majority_vote(short_counts_df, 8).union(_majority_vote(long_counts_df, 32))


def hamming_distance(one: Column, other: Column) -> Column:
    return sum(bit_count(one[half].bitwiseXOR(other[half])) for half in HALVES)


def block_keys(simhash: Column, max_differing_bits: int) -> list[Column]:
    """Return blocking keys such that hashes within Hamming distance ``max_differing_bits`` share at least one."""
    n_blocks = max_differing_bits + 1

    def hash_block(block_idx: int) -> Column:
        mask = (1 << N_BITS * (block_idx + 1) // n_blocks) - (
            1 << N_BITS * block_idx // n_blocks
        )
        bits = (
            simhash[half].bitwiseAND(_to_signed_int64(mask >> 64 * i))
            for i, half in enumerate(HALVES)
        )
        return xxhash64(lit(block_idx), *bits)

    return [hash_block(block_idx) for block_idx in range(n_blocks)]


def _count_votes_in_byte_lanes(lines_df: DataFrame, *batch_keys: Column) -> DataFrame:
    """Count the votes for each bit, packing eight one-byte counters (lanes) into each 64-bit sum."""
    distinct_words = array_distinct(split(regexp_replace("plain", NUMBER, "0"), " "))
    words_df = lines_df.select(
        "line", posexplode(distinct_words).alias("position", "word")
    )
    hashes_df = words_df.withColumns(
        {half: xxhash64(lit(i), "word") for i, half in enumerate(HALVES)}
    )
    sum_exprs = (
        f"coalesce(sum(({half} >> {bit}) & {_lane_mask(8)}), 0) AS {half}_{bit}"
        for half in HALVES
        for bit in range(8)
    )
    return hashes_df.groupBy("line", *batch_keys).agg(
        count("*").alias("n_votes"), *map(expr, sum_exprs)
    )


def _widened(portions: DataFrame) -> DataFrame:
    """Sum each line's partial vote counts into 32-bit lanes."""
    sum_exprs = (
        f"coalesce(sum(({half}_{bit % 8} >> {bit - bit % 8}) & {0xFF * _lane_mask(32)}), 0) AS {half}_{bit}"
        for half in HALVES
        for bit in range(32)
    )
    return portions.groupBy("line").agg(
        F.sum("n_votes").alias("n_votes"), *map(expr, sum_exprs)
    )


def _majority_vote(counts_df: DataFrame, lane_bits: int) -> DataFrame:
    mask = _lane_mask(lane_bits)
    shifts = range(lane_bits)
    # With this bias, a lane carries into its second-highest bit if and only if its count is a strict majority.
    carry_bit = lane_bits - 2
    counts_df = counts_df.withColumn(
        "bias", expr(f"({(1 << carry_bit) - 1} - (coalesce(n_votes, 0) >> 1)) * {mask}")
    )
    # Use one projection per half: a single projection generates code that is too large for the JVM to compile.
    for half in HALVES:
        majority_bits = (
            f"(((({half}_{shift} + bias) >> {carry_bit}) & {mask}) << {shift})"
            for shift in shifts
        )
        counts_df = with_column_once(counts_df, half, expr(" | ".join(majority_bits)))
    return counts_df.select("line", struct(*HALVES).alias("simhash"))


def _lane_mask(lane_bits: int) -> int:
    """Return a 64-bit mask with the lowest bit of each lane set."""
    return sum(1 << shift for shift in range(0, 64, lane_bits))


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63
