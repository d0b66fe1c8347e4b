"""Helpers for tasks that process Arrow batches of text with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_ROWS = 10_000
ENTRY_OVERHEAD = (
    110  # Python memory overhead, in bytes, for a dictionary entry of two byte strings
)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``max_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            bounds = [
                *run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes),
                batch.num_rows,
            ]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over rows as tuples, keeping one batch in memory at a time."""
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches. The inverse of ``batches_to_rows``, intended for small rows."""
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[
            sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the first index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of ``raw_bytes``; offsets count array elements."""
    bounds = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a list-of-structs array from one flat array per field."""
    items = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], names=list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that any subset of the output bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit integers."""
    return mix64(
        mix64(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
    ) | np.uint64(1)


@dataclass(frozen=True)
class HashedWords:
    """64-bit word hashes for a batch of texts; text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, normalise: Callable[[pa.Array], pa.Array]
    ) -> HashedWords:
        """Split on ASCII whitespace, then normalise and hash each distinct word once. Empty words are dropped."""
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        vocabulary = normalise(encoded.dictionary).cast(pa.binary())
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()),
            np.uint64,
            len(vocabulary),
        )
        indices = encoded.indices.to_numpy()
        non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[indices]
        bounds = sizes_to_offsets(pc.list_value_length(words).to_numpy())
        return cls(hashes[indices[non_empty]], sizes_to_offsets(non_empty)[bounds])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class FragmentCache:
    """A memory-bounded cache for the results of an expensive function on short text fragments.

    ``compute`` maps a list of fragments to one byte string each. The cache is cleared when it is full.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = 128 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts before each byte set in ``split_mask`` and return the joined results in ``raw_bytes`` format."""
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = binary_array(data, bounds).dictionary_encode()
        results = pa.array(
            self._look_up(encoded.dictionary.to_pylist()), pa.large_binary()
        )
        result_bytes, result_bounds = raw_bytes(results.take(encoded.indices))
        return result_bytes, result_bounds[np.searchsorted(bounds, offsets)]

    def _look_up(self, fragments: list[bytes]) -> list[bytes]:
        if self._n_bytes > self._max_bytes:
            self._known, self._n_bytes = {}, 0
        results = list(map(self._known.get, fragments))
        misses = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(
            misses, self._compute([fragments[index] for index in misses]), strict=True
        ):
            results[index] = self._known[fragments[index]] = result
            self._n_bytes += len(fragments[index]) + len(result) + ENTRY_OVERHEAD
        return results
