"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

An *overlap* is a window of words that matches a window of a benchmark item up to a few substitutions. A
*seed* hashes only the window positions selected by a fixed mask. With ``k`` substitutions allowed, positions
are assigned round-robin to ``k + 2`` classes and each pair of classes forms a mask. At least two classes contain
no substitutions, so every overlap shares a seed with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    pmod,
    size,
    struct,
    zip_with,
)

from moodstream.execution import materialize
from moodstream.llm.batches import (
    HashedWords,
    mix64,
    odd_multipliers,
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from moodstream.llm.frames import (
    FILTER_PROBES,
    filter_bits,
    select_id_and_text,
    text_or_empty,
)
from moodstream.session import distribute_package

WINDOW_SCHEMA = "id long, start long, words array<long>, seeds array<long>"
# Scripts that are written without spaces between words.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
HASH_BATCH_BYTES = 1 << 20
FILTER_BITS_PER_SEED = 256
MAX_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. Windows span ``window_words`` words; shorter non-empty items form a single window."""

    window_words: int = 13
    max_substitutions: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.max_substitutions <= self.window_words - 2:
            raise ValueError(
                "A window needs at least two words that are not substituted."
            )

    def substitutions(self, width: int) -> int:
        """Return the number of substitutions allowed in a window, proportional to its ``width``."""
        return self.max_substitutions * width // self.window_words

    def seeds(self, hashes: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield one array per mask, holding the seed of the window starting at each word."""
        n_windows = max(0, len(hashes) - width + 1)
        n_classes = self.substitutions(width) + 2
        multipliers = odd_multipliers(width, seed=width)
        class_hashes = [
            sum(
                hashes[pos : pos + n_windows] * multipliers[pos]
                for pos in range(class_idx, width, n_classes)
            )
            for class_idx in range(n_classes)
        ]
        return (mix64(left + right) for left, right in combinations(class_hashes, 2))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id, start, end, item_id, substitutions`` for each document window that overlaps the benchmark.

    ``docs`` has columns ``doc_id, text`` and ``benchmark`` has ``item_id, text``. Words are split on ASCII whitespace,
    lowercased and reduced to letters, marks and digits; ``[start, end)`` indexes the remaining words. In scripts
    without spaces, each character is a word. ``item_id`` is the smallest id among the closest matches. An item made
    of a few common words overlaps many documents, so exclude bare answers from the benchmark.

    A Bloom filter of at most 16 MiB prunes windows without a benchmark seed before the shuffle. The remaining
    candidates are joined with the benchmark on seed and verified word by word, so the benchmark can be any size.

    Null texts are treated as empty. Duplicate documents and items do not affect the result, and overlaps from rows
    with the same id are combined. Documents with a null id cannot be reported and are skipped; items with a null id
    are still matched. Long texts are not truncated. Other columns are ignored regardless of name. The result is
    empty if either input is empty.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    items = benchmark.select(
        col("item_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    benchmark_seeds = materialize(
        items.mapInArrow(partial(_benchmark_windows, seeds), WINDOW_SCHEMA)
        .groupBy(col("words").alias("item_words"), "seeds")
        .agg(F.min("id").alias("item_id"))
        .select(explode("seeds").alias("seed"), "item_words", "item_id"),
        "benchmark-seeds",
    )
    n_seeds, widths = benchmark_seeds.agg(
        count("*"), collect_set(size("item_words"))
    ).first()
    bloom = spark.sparkContext.broadcast(_build_bloom_filter(benchmark_seeds, n_seeds))

    doc_texts = (
        select_id_and_text(docs)
        .filter(col("doc_id").isNotNull())
        .withColumnRenamed("doc_id", "id")
    )
    windows = doc_texts.mapInArrow(
        partial(_candidate_windows, seeds, widths, bloom), WINDOW_SCHEMA
    )
    candidates = windows.select(
        "id", "start", "words", explode("seeds").alias("seed")
    ).join(benchmark_seeds, "seed")
    width = size("words")
    n_substitutions = size(
        F.filter(
            zip_with("words", "item_words", lambda a, b: ~a.eqNullSafe(b)), lambda x: x
        )
    )
    max_substitutions = get(
        lit([seeds.substitutions(n) for n in range(seeds.window_words + 1)]), width
    )
    return (
        candidates.withColumn("substitutions", n_substitutions)
        .filter(col("substitutions") <= max_substitutions)
        .groupBy(
            col("id").alias("doc_id"), "start", (col("start") + width).alias("end")
        )
        .agg(F.min(struct("substitutions", "item_id")).alias("closest"))
        .select("doc_id", "start", "end", "closest.item_id", "closest.substitutions")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_overlap_words, n_items, first_item_id`` for each row of ``docs``.

    ``n_overlap_words`` counts the words covered by any overlap. Edge cases are handled as in ``find_overlaps``.
    """
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = greatest(
        lit(0), col("end") - greatest("start", F.max("end").over(preceding_rows))
    )
    overlap_stats = (
        find_overlaps(docs, benchmark, seeds)
        .withColumn("fresh", n_new_words)
        .groupBy("doc_id")
        .agg(
            F.sum("fresh").alias("words"),
            count_distinct("item_id").alias("items"),
            F.min("item_id").alias("item"),
        )
    )
    joined = docs.select("doc_id").join(overlap_stats, "doc_id", "left")
    return joined.select(
        "doc_id",
        col("words").isNotNull().alias("contaminated"),
        coalesce("words", lit(0)).alias("n_overlap_words"),
        coalesce("items", lit(0)).alias("n_items"),
        col("item").alias("first_item_id"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` whose id has no benchmark overlap, preserving all columns."""
    contaminated_ids = find_overlaps(docs, benchmark, seeds).select("doc_id").distinct()
    return docs.join(contaminated_ids, "doc_id", "left_anti").select(
        *(f"`{name}`" for name in docs.columns)
    )


def _hash_words(texts: pa.Array) -> HashedWords:
    return HashedWords.of(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPTS, r" \0 "), _normalise
    )


def _normalise(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def _benchmark_windows(
    seeds: SpacedSeeds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, HASH_BATCH_BYTES):
        words = _hash_words(batch["text"])
        widths = np.minimum(words.counts, seeds.window_words)
        for width in np.unique(widths[widths > 0]).tolist():
            starts = concat_ranges(
                words.offsets[:-1][widths == width],
                words.counts[widths == width] - width + 1,
            )
            window_seeds = np.column_stack(
                [mask_seeds[starts] for mask_seeds in seeds.seeds(words.hashes, width)]
            )
            yield _build_window_batch(
                batch,
                words,
                width,
                starts,
                window_seeds,
                np.ones(window_seeds.shape, bool),
            )


def _candidate_windows(
    seeds: SpacedSeeds,
    widths: Sequence[int],
    bloom: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, HASH_BATCH_BYTES):
        words = _hash_words(batch["text"])
        for width in widths:
            seeds_by_mask = list(seeds.seeds(words.hashes, width))
            hits_by_mask = [
                _probe_bloom_filter(bloom.value, mask_seeds)
                for mask_seeds in seeds_by_mask
            ]
            starts = np.unique(np.concatenate(hits_by_mask))
            starts = starts[
                starts + width
                <= words.offsets[np.searchsorted(words.offsets, starts, side="right")]
            ]
            if len(starts):
                window_seeds = np.column_stack(
                    [mask_seeds[starts] for mask_seeds in seeds_by_mask]
                )
                selected = np.column_stack(
                    [np.isin(starts, hits) for hits in hits_by_mask]
                )
                yield _build_window_batch(
                    batch, words, width, starts, window_seeds, selected
                )


def _build_window_batch(
    batch: pa.RecordBatch,
    words: HashedWords,
    width: int,
    starts: np.ndarray,
    seeds: np.ndarray,
    selected: np.ndarray,
) -> pa.RecordBatch:
    def to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(sizes), pa.int32()), values.view(np.int64)
        )

    row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    widths = np.full(len(starts), width)
    return pa.record_batch(
        {
            "id": batch["id"].take(row_indices),
            "start": starts - words.offsets[row_indices],
            "words": to_list_array(widths, words.hashes[concat_ranges(starts, widths)]),
            "seeds": to_list_array(selected.sum(axis=1), seeds[selected]),
        }
    )


def _build_bloom_filter(benchmark_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's low bits select a 64-bit word and its high bits select the bits to set."""
    n_words = min(
        MAX_FILTER_WORDS, 1 << (n_seeds * FILTER_BITS_PER_SEED // 64).bit_length()
    )
    seeds_by_word = benchmark_seeds.groupBy(pmod("seed", lit(n_words)).alias("word"))
    word_bits = seeds_by_word.agg(
        bit_or(filter_bits(col("seed"))).alias("bits")
    ).toArrow()
    words = np.zeros(n_words, np.int64)
    words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the filter."""
    words = bloom[seeds.view(np.int64) & (len(bloom) - 1)]
    hit_indices = np.flatnonzero((words >> (seeds >> np.uint64(58))) & np.uint64(1))
    for probe in range(1, FILTER_PROBES):
        bit_positions = (seeds[hit_indices] >> np.uint64(58 - 6 * probe)) & np.uint64(
            63
        )
        hit_indices = hit_indices[
            (words[hit_indices] >> bit_positions) & np.uint64(1) > 0
        ]
    return hit_indices
