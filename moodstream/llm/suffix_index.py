"""Substring queries on a sequence, vectorized over arrays of positions."""

from __future__ import annotations

import numpy as np

from moodstream.llm.batches import run_starts

NO_SUCCESSOR = np.iinfo(np.int32).max


class WaveletTree:
    """A wavelet matrix of non-negative integers. Each level partitions by one bit and stores its nodes contiguously."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            is_zero = (values >> bit) & 1 == 0
            zeros_before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, out=zeros_before[1:])
            self._levels.append((bit, zeros_before))
            values = np.concatenate(
                (values.compress(is_zero), values.compress(~is_zero))
            )

    def successors(
        self, low: np.ndarray, high: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value at or above the bound in each range ``values[low:high]``, or ``NO_SUCCESSOR``."""
        n_below = self._count_below(low, high, bounds)
        exists = n_below < high - low
        result = np.full(len(low), NO_SUCCESSOR)
        result[exists] = self._smallest(low[exists], high[exists], n_below[exists])
        return result

    def _count_below(
        self, low: np.ndarray, high: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        count = np.zeros_like(low)
        exceeds_bit_width = bounds >> len(self._levels) > 0
        size = high - low
        for bit, zeros_before in self._levels:
            zero_ranks = (zeros_before.take(low), zeros_before.take(high))
            goes_right = (bounds >> bit) & 1 == 1
            count += goes_right * (zero_ranks[1] - zero_ranks[0])
            low, high = _child_range(
                (low, high), zero_ranks, zeros_before[-1], goes_right
            )
        return np.where(exceeds_bit_width, size, count)

    def _smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        value = np.zeros_like(low)
        for _, zeros_before in self._levels:
            zero_ranks = zeros_before.take(low), zeros_before.take(high)
            goes_right = k >= zero_ranks[1] - zero_ranks[0]
            value = 2 * value + goes_right
            k = k - goes_right * (zero_ranks[1] - zero_ranks[0])
            low, high = _child_range(
                (low, high), zero_ranks, zeros_before[-1], goes_right
            )
        return value


class SuffixIndex:
    """A suffix array built by prefix doubling. The first and last symbols of the sequence must be unique.

    Every doubling level is retained: ``ranks[k][i]`` is the start of the suffix array interval that shares its first
    ``2**k`` symbols with suffix ``i``, and ``block_counts[k][j]`` is the size of that interval for the dyadic block
    at ``i = j * 2**k``.
    """

    def __init__(self, symbols: np.ndarray):
        self.suffixes = np.argsort(symbols).astype(np.int32)
        self.ranks: list[np.ndarray] = []
        self.block_counts: list[np.ndarray] = []
        tied_idx = np.arange(len(symbols))
        keys = symbols[self.suffixes]
        rank = np.empty(len(symbols), np.int32)
        while len(tied_idx):
            length = 1 << len(self.ranks)
            starts = run_starts(keys)
            sizes = np.diff(np.append(starts, len(keys)))
            positions = self.suffixes[tied_idx]
            rank = rank.copy()
            counts = np.ones(len(symbols), np.int32)
            rank[positions], counts[positions] = np.repeat(
                tied_idx[starts], sizes
            ), np.repeat(sizes, sizes)
            self.ranks.append(rank)
            self.block_counts.append(counts[::length].copy())

            tied_idx = tied_idx[counts[positions] > 1]
            positions = self.suffixes[tied_idx]
            keys = rank[positions].astype(np.int64) << 32 | rank[positions + length]
            order = np.argsort(keys)
            self.suffixes[tied_idx], keys = positions[order], keys[order]

    def match_forward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of the suffixes at each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            lengths += (rank[left + lengths] == rank[right + lengths]) * (1 << level)
        return lengths

    def match_backward(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of distinct positions."""
        lengths = np.zeros(len(earlier), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            left = earlier - lengths - (1 << level)
            right = later - lengths - (1 << level)
            lengths += (
                (left >= 0)
                & (rank.take(left, mode="clip") == rank.take(right, mode="clip"))
            ) * (1 << level)
        return lengths


def _child_range(
    endpoints: tuple, zero_ranks: tuple, n_zeros: int, goes_right: np.ndarray
) -> list[np.ndarray]:
    """Map a range's endpoints to the next level, given the number of zeros before each endpoint."""
    return [
        rank + goes_right * (n_zeros + endpoint - 2 * rank)
        for endpoint, rank in zip(endpoints, zero_ranks)
    ]
