"""Detect consecutive repeats of word sequences, which are typical of spam and looping text generators.

A *run* is a maximal span of words whose smallest period ``q`` repeats several times. If ``2**k <= q <
2**(k + 1)``, the run's first dyadic block of ``2**k`` words recurs within the next ``2**k`` start positions after it.
Each block's occurrences in that window are found with range successor queries on a wavelet tree over the suffix
array. They form an arithmetic progression, which leaves one candidate period to extend in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    transform,
    when,
)

from moodstream.llm.batches import (
    list_array,
    sizes_to_offsets,
    split_words,
    slice_text_batches,
)
from moodstream.llm.frames import select_id_and_text
from moodstream.llm.suffix_index import SuffixIndex, WaveletTree
from moodstream.session import distribute_package

RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
INDEX_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 4:
            raise ValueError(
                "Dyadic blocks are certain to find only runs of four periods or more."
            )


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id, n_words, runs, collapsed`` for each row of ``docs(doc_id, text)``, without a shuffle.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. ``runs`` lists every run, sorted by start
    and then period; runs may overlap and nest. ``collapsed`` drops every word that falls after the first period of
    any run and joins the remaining words with single spaces.

    Null, empty and blank texts have no runs and collapse to an empty string. Each text, however long, is indexed by a
    single task, using ``O(n log n)`` memory for ``n`` words. Rows are processed independently, so duplicates get equal
    results and null ids are preserved. All other columns are ignored. Empty input produces no rows.
    """
    distribute_package(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        partial(_find_runs_in_batches, rule), RESULT_SCHEMA
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exponent (length / period, compared exactly), or null if there are none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    return aggregate(runs, get(runs, 0), max_by_exponent)


def run_digests(runs_df: DataFrame) -> DataFrame:
    """Summarise each ``find_runs`` row with its most repeated run and checksums of its runs and collapsed text."""
    run_lines = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    best = col("best")
    return runs_df.withColumn("best", most_repeated_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        call_function("div", 1000 * best.length, best.period).alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _find_runs_in_batches(
    rule: RunRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, INDEX_BATCH_BYTES):
        words, offsets = split_words(batch["text"])
        start, end, period = _find_runs_in_texts(
            words.dictionary_encode().indices.to_numpy(), offsets, rule
        )
        coverage_deltas = np.bincount(
            start + period, minlength=len(words) + 1
        ) - np.bincount(end, minlength=len(words) + 1)
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        retained_words = pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(keep_mask)[offsets], pa.int32()),
            words.filter(keep_mask),
        )
        run_bounds = np.searchsorted(start, offsets)
        doc_start = np.repeat(offsets[:-1], np.diff(run_bounds))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "runs": list_array(
                    run_bounds,
                    start=start - doc_start,
                    length=end - start,
                    period=period,
                ),
                "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
            }
        )


def _find_runs_in_texts(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> tuple[np.ndarray, ...]:
    """Return the start, end and period of each run in the concatenated texts, sorted by start and period.

    The texts share one index. Each gets a disjoint symbol range and a leading separator, so matches cannot cross texts.
    """
    separators = np.arange(len(offsets)) << 32
    symbols = np.insert(
        np.repeat(separators[:-1], np.diff(offsets)) + word_ids + 1, offsets, separators
    )
    index = SuffixIndex(symbols)
    block, period = _find_candidates(index)
    start = block - index.match_backward(block, block + period)
    end = block + period + index.match_forward(block, block + period)
    run_idx = np.flatnonzero(
        end - start >= np.maximum(rule.min_words, rule.min_repeats * period)
    )
    # Deduplicate by span: many blocks find the same run, some with a multiple of its smallest period.
    run_idx = run_idx[np.lexsort((period[run_idx], start[run_idx]))]
    run_idx = run_idx[
        np.sort(np.unique(start[run_idx] << 32 | end[run_idx], return_index=True)[1])
    ]
    n_separators = (symbols[start[run_idx]] >> 32) + 1
    return start[run_idx] - n_separators, end[run_idx] - n_separators, period[run_idx]


def _find_candidates(index: SuffixIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and candidate period of each dyadic block that recurs in the following window."""
    block, length, low, high = _repeated_blocks(index)
    tree = WaveletTree(index.suffixes)
    first = tree.successors(low, high, block + length)
    block, length, low, high, first = (
        values[first < block + 2 * length]
        for values in (block, length, low, high, first)
    )
    second = tree.successors(low, high, first + 1)

    # If a block occurs multiple times, the spacing is a short period of the block. In a run with a longer period,
    # the short period extends equally far past the correct occurrence and past the block itself.
    has_multiple = second < block + 2 * length
    step = (second - first)[has_multiple]
    period = first - block
    first_extension, block_extension = (
        index.match_forward(pos[has_multiple], pos[has_multiple] + step)
        for pos in (first, block)
    )
    period[has_multiple] += first_extension - block_extension
    in_range = (length <= period) & (period < 2 * length)
    return block[in_range], period[in_range]


def _repeated_blocks(index: SuffixIndex) -> Iterator[np.ndarray]:
    """Return the start, length and suffix array range of blocks that occur at least three times.

    The first block of a run always meets this threshold.
    """
    levels = []
    for level, (rank, counts) in enumerate(zip(index.ranks, index.block_counts)):
        block_idx = np.flatnonzero(counts >= 3)
        low = rank[block_idx << level]
        levels.append(
            (
                block_idx << level,
                np.full(len(block_idx), 1 << level),
                low,
                low + counts[block_idx],
            )
        )
    return map(np.concatenate, zip(*levels))
