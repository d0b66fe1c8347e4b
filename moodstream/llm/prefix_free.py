"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A *trigger* is a text window whose rolling hashes satisfy a selection rule. A *phrase* runs from one trigger
to the end of the next. Since a trigger depends only on its own bytes, no phrase suffix that contains a full
trigger is a prefix of another. Corpus suffixes therefore sort by the rank of their phrase suffix in the
dictionary of distinct phrases, and then by the rank of the parse that follows the phrase.

Triggers here are closed syncmers: windows whose minimum four-byte hash is their first or last. This bounds
the gap between triggers, so every string of ``match_bytes`` contains a full trigger and the parse is only needed
to that depth. Equal strings have the same first trigger, so suffixes can be partitioned by trigger and sorted
independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from moodstream.llm.batches import (
    mix64,
    odd_multipliers,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

HASHED_BYTES = 4
MAX_GAP = 32
MIN_MATCH_BYTES, MAX_MATCH_BYTES = 12, 250


@dataclass(frozen=True)
class Parse:
    """Phrases of a batch of documents, each with the start offset of its closing trigger and its suffix range.

    Suffix ``d`` of a phrase starts ``d`` bytes before that trigger. Suffixes ``nearest`` through ``farthest``
    belong to the phrase and have at least ``match_bytes`` remaining in their document.
    """

    trigger: np.ndarray
    document: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def take(self, indices: np.ndarray) -> Parse:
        return Parse(
            self.trigger[indices],
            self.document[indices],
            self.nearest[indices],
            self.farthest[indices],
        )

    def single_suffixes(self) -> Parse:
        """Explode the parse into one phrase per suffix."""
        counts = self.farthest - self.nearest + 1
        exploded = self.take(np.repeat(np.arange(len(counts)), counts))
        distance = concat_ranges(self.nearest, counts)
        return Parse(exploded.trigger, exploded.document, distance, distance)


@dataclass(frozen=True)
class Parser:
    """Prefix-free parser for finding matches of length ``match_bytes``."""

    match_bytes: int = 50

    def __post_init__(self) -> None:
        if not MIN_MATCH_BYTES <= self.match_bytes <= MAX_MATCH_BYTES:
            raise ValueError(
                f"A match must have {MIN_MATCH_BYTES} to {MAX_MATCH_BYTES} bytes."
            )

    @property
    def gap(self) -> int:
        """Maximum distance between consecutive triggers."""
        return min(MAX_GAP, (self.match_bytes - HASHED_BYTES + 1) // 2)

    @property
    def trigger_bytes(self) -> int:
        return self.gap + HASHED_BYTES

    @cached_property
    def phrase_type(self) -> np.dtype:
        """Record dtype for a phrase and the start of the following parse. Bytes outside all its suffixes are zero."""
        context = ("context", np.uint8, (self.gap - 1 + self.match_bytes,))
        return np.dtype([("nearest", np.uint8), ("farthest", np.uint8), context])

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Parse:
        """Parse the concatenated documents in ``data``. Phrases never cross document boundaries."""
        trigger = self._triggers(data)
        doc_idx = np.searchsorted(offsets, trigger, side="right") - 1
        first_start = np.maximum(
            np.append(0, trigger[:-1] + 1)[: len(trigger)], offsets[doc_idx]
        )
        nearest = np.maximum(0, trigger + self.match_bytes - offsets[doc_idx + 1])
        parse = Parse(trigger, doc_idx, nearest, trigger - first_start)
        return parse.take(np.flatnonzero(parse.nearest <= parse.farthest))

    def trigger_hashes(self, data: np.ndarray, parse: Parse) -> np.ndarray:
        """Return a 64-bit hash of each phrase's closing trigger."""
        words = _unaligned_words(data, np.uint64)
        offsets = [*range(0, self.trigger_bytes - 8, 8), self.trigger_bytes - 8]
        factors = odd_multipliers(len(offsets))
        return mix64(
            sum(
                mix64(words[parse.trigger + offset] * factor)
                for offset, factor in zip(offsets, factors)
            )
        )

    def phrases(self, data: np.ndarray, parse: Parse) -> np.ndarray:
        """Return the phrases as ``phrase_type`` records. Two records are equal only if all their suffixes are equal."""
        records = np.zeros(len(parse.trigger), self.phrase_type)
        records["nearest"], records["farthest"] = parse.nearest, parse.farthest
        left_pad = self.gap - 1
        width = self.gap - 1 + self.match_bytes
        contexts = sliding_window_view(np.pad(data, (left_pad, width)), width)[
            parse.trigger
        ]
        columns = np.arange(width, dtype=np.int16)
        start = (left_pad - parse.farthest).astype(np.int16)
        end = (width - parse.nearest).astype(np.int16)
        records["context"] = contexts * (
            (columns >= start[:, None]) & (columns < end[:, None])
        )
        return records

    def repeated_suffixes(self, phrases: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a per-phrase bitmask of suffixes whose first ``match_bytes`` also occur in a document with a lower id.

        ``phrases`` must include every phrase with the same closing triggers. Phrases are deduplicated before sorting.
        """
        distinct, inverse, min_doc_ids = deduplicate_records(phrases, doc_ids)
        counts = distinct["farthest"].astype(np.int64) - distinct["nearest"] + 1
        phrase_idx = np.repeat(np.arange(len(distinct)), counts)
        distance = concat_ranges(distinct["nearest"], counts)
        order, is_group_start = self._corpus_order(
            distinct["context"], phrase_idx, distance
        )

        suffix_doc_ids = min_doc_ids[phrase_idx[order]]
        group_min_ids = np.minimum.reduceat(
            suffix_doc_ids, np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = suffix_doc_ids > group_min_ids
        bits = np.uint32(1) << distance.astype(np.uint32)
        starts = sizes_to_offsets(counts)[:-1]
        duplicate_mask = np.bitwise_or.reduceat(bits * is_duplicate, starts)
        full_mask = np.bitwise_or.reduceat(bits, starts)
        return np.where(
            doc_ids > min_doc_ids[inverse], full_mask[inverse], duplicate_mask[inverse]
        )

    def _corpus_order(
        self, contexts: np.ndarray, phrase_idx: np.ndarray, distance: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the suffix array and a mask of suffixes that differ from their predecessor within ``match_bytes``."""
        phrase_end = self.gap - 1 + self.trigger_bytes
        dictionary_rank = self._dictionary_ranks(
            contexts[:, :phrase_end], phrase_idx, distance
        )
        continuations, parse_rank = _sorted_distinct(contexts[:, phrase_end:])
        order = np.argsort(
            dictionary_rank * len(continuations) + parse_rank[phrase_idx]
        )

        dictionary_rank = dictionary_rank[order]
        parse_rank = parse_rank[phrase_idx[order]]
        is_group_start = np.append(True, dictionary_rank[1:] != dictionary_rank[:-1])
        ties = np.flatnonzero(~is_group_start)
        mismatches = (
            continuations[parse_rank[ties]] != continuations[parse_rank[ties - 1]]
        )
        remaining_bytes = self.match_bytes - self.trigger_bytes - distance[order[ties]]
        is_group_start[ties] = mismatches.any(axis=1) & (
            mismatches.argmax(axis=1) < remaining_bytes
        )
        return order, is_group_start

    def _dictionary_ranks(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, distance: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's rank in the suffix array of the distinct phrases. Equal phrase suffixes share a rank."""
        dictionary, entry_idx = _sorted_distinct(phrases)
        slots = entry_idx[phrase_idx] * self.gap + (self.gap - 1 - distance)
        is_used = np.zeros(len(dictionary) * self.gap, bool)
        is_used[slots] = True
        rows, starts = np.divmod(np.flatnonzero(is_used), self.gap)
        width = dictionary.shape[1]
        suffixes = sliding_window_view(
            np.pad(dictionary, ((0, 0), (0, self.gap - 1))), width, axis=1
        )[rows, starts]
        return _sorted_distinct(suffixes)[1][(np.cumsum(is_used) - 1)[slots]]

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        n_windows = len(data) - self.trigger_bytes + 1
        if n_windows <= 0:
            return np.zeros(0, np.int64)
        hashes = _unaligned_words(data, np.uint32) * np.uint32(0x9E3779B1)
        window_min, window_size = hashes, 1
        while window_size <= self.gap:
            step = min(window_size, self.gap + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (window_min == hashes[:n_windows]) | (window_min == hashes[self.gap :])
        )


def deduplicate_records(
    records: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct records, the inverse indices, and the minimum document id per distinct record."""
    distinct, inverse = _sorted_distinct(
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize)
    )
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return distinct.view(records.dtype).ravel(), inverse, min_doc_ids


def _sorted_distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix in lexicographic order, and the dense rank of each input row."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    order = np.argsort(strings, kind="stable")
    starts = run_starts(strings[order])
    ranks = np.empty(len(rows), np.int64)
    ranks[order] = np.repeat(
        np.arange(len(starts)), np.diff(np.append(starts, len(rows)))
    )
    return np.ascontiguousarray(rows[order[starts]]), ranks


def _unaligned_words(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return an overlapping view with one ``dtype`` word starting at each byte offset."""
    size = np.dtype(dtype).itemsize
    return np.ndarray(
        max(0, len(data) - size + 1), dtype, np.ascontiguousarray(data), strides=(1,)
    )
