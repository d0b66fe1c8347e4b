"""MinHash signatures of word shingles, LSH band keys, and odd sketches for similarity estimation.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two
documents cancel in the XOR of their sketches, so every bit contributes to distinguishing high similarities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodstream.llm.batches import (
    HashedWords,
    mix64,
    odd_multipliers,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)


@dataclass(frozen=True)
class MinHash:
    """Settings for finding sets whose Jaccard similarity is at least ``threshold_percent``.

    The number of bands and the sketch cutoff are derived from ``miss_rate``, the maximum false negative rate of
    each stage for a pair exactly at the threshold. The rate is much lower for more similar pairs.
    """

    threshold_percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    sketch_bits: int = 1024
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 50 <= self.threshold_percent <= 100 or self.sketch_bits % 64:
            raise ValueError(
                "The threshold must be 50 to 100 percent, and a sketch a multiple of 64 bits."
            )

    @cached_property
    def n_bands(self) -> int:
        band_mismatch_prob = 1 - (self.threshold_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    @cached_property
    def min_estimate(self) -> float:
        """Lower confidence bound on the estimate at the threshold. Each mismatched sample sets at most two bits."""
        n = self.n_samples
        mismatch_prob = 1 - self.threshold_percent / 100
        binomial_pmf = [
            math.comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            for k in range(n + 1)
        ]
        max_mismatches = max(
            k for k in range(n + 1) if sum(binomial_pmf[k:]) >= self.miss_rate
        )
        return float(self.estimate(np.array(2 * max_mismatches)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

        A text shorter than one shingle yields a single shingle of all its words. A text with no words yields none.
        """
        words = HashedWords.of(texts, pc.ascii_lower)
        width = self.shingle_words
        padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
        padded = np.zeros(len(words.hashes) + (width - 1) * (len(texts) + 1), np.uint64)
        padded[concat_ranges(padded_starts, words.counts)] = words.hashes
        n_windows = len(padded) - width + 1
        window_hashes = mix64(
            sum(
                padded[i : i + n_windows] * factor
                for i, factor in enumerate(odd_multipliers(width))
            )
        )
        n_shingles = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        sorted_hashes = (
            np.sort(window_hashes[start : start + n])
            for start, n in zip(padded_starts.tolist(), n_shingles.tolist())
        )
        return [hashes[run_starts(hashes)] for hashes in sorted_hashes]

    def samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, with one row per set and one column per permutation. Empty sets get zeros."""
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        values = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        signatures = np.zeros((self.n_samples, len(shingle_sets)), np.uint32)
        for row, factor in zip(
            signatures, odd_multipliers(self.n_samples, seed=1).astype(np.uint32)
        ):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        return np.ascontiguousarray(signatures.T)

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """Compute one LSH key per set and band. Keys from different bands never match."""
        return (
            self._tagged(samples)
            .reshape(len(samples), self.n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Build each set's sketch as a row of 64-bit words; a bit is set if an odd number of samples hash to it."""
        bit_indices = (self._tagged(samples) % np.uint64(self.sketch_bits)).astype(
            np.int64
        )
        flat_indices = bit_indices + self.sketch_bits * np.arange(len(samples))[:, None]
        parity = (
            np.bincount(flat_indices.ravel(), minlength=len(samples) * self.sketch_bits)
            & 1
        )
        return (
            np.packbits(parity.astype(bool)).view(np.uint64).reshape(len(samples), -1)
        )

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distances / self.sketch_bits, 1e-9)
        return 1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias)

    def _tagged(self, samples: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each sample combined with its column index."""
        return mix64(
            mix64(
                samples
                | (np.arange(1, self.n_samples + 1, dtype=np.uint64) << np.uint64(32))
            )
        )
