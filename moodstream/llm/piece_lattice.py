"""Word segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np

from moodstream.llm.batches import sizes_to_offsets, run_starts


class PieceVocabulary:
    """Vocabulary of byte-level subword pieces, in which a space may appear only as the first byte.

    All single bytes are included, so any word can be segmented. Pieces are stored reversed in a trie. Each node has
    a 256-bit bitmap of its children, which are numbered consecutively, so a transition is a lookup and a popcount.
    """

    def __init__(self, pieces: Iterable[bytes]):
        subwords = {piece for piece in pieces if piece and b" " not in piece[1:]}
        self.pieces = sorted(subwords | {bytes([byte]) for byte in range(256)})
        paths = {
            piece[::-1][:length]
            for piece in self.pieces
            for length in range(len(piece) + 1)
        }
        nodes = {
            path: node
            for node, path in enumerate(
                sorted(paths, key=lambda path: (len(path), path))
            )
        }
        edges = np.array(
            [nodes[path[:-1]] << 8 | path[-1] for path in nodes if path], np.uint64
        )
        self._children = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(self._children, edges >> 6, np.uint64(1) << (edges & 63))
        self._first_child = sizes_to_offsets(np.bitwise_count(self._children)) + 1
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece[::-1]] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_ranks(cls, path: str) -> PieceVocabulary:
        """Load a ``.tiktoken`` file, which has one Base64-encoded piece and its rank per line."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def endings(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1, yield the indices into ``ends`` where a piece of that length ends, and the piece ids."""
        active = np.arange(len(ends))
        node = np.zeros(len(ends), np.int64)
        length = 1
        while len(active):
            byte = data.take(ends[active] - length, mode="clip")
            bitmap_idx = 4 * node + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            children = self._children[bitmap_idx]
            advancing = np.flatnonzero(
                (children & bit > 0) & (max_lengths[active] >= length)
            )
            node = (
                self._first_child[bitmap_idx] + np.bitwise_count(children & (bit - 1))
            )[advancing]
            active = active[advancing]
            length = length + 1
            piece_ids = self._piece_at[node]
            matches = np.flatnonzero(piece_ids >= 0)
            yield active[matches], piece_ids[matches]


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an arc per matching piece.

    Every segmentation passes through any boundary that no piece crosses, so the *spans* between such boundaries
    are summed independently. Arcs are sorted by end offset within their span, and each vectorised step advances
    all spans by one byte. Text without spaces therefore needs about as few steps as text with spaces.

    ``pieces`` and ``words`` hold the piece id and word index of each arc. Weights are per-arc log probabilities.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, data: np.ndarray, offsets: np.ndarray
    ):
        word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        ends = np.arange(1, len(data) + 1)
        matches_by_length = list(
            vocabulary.endings(data, ends, ends - offsets[word_idx])
        )
        span_bounds = _uncrossed_boundaries(matches_by_length, len(data))
        depth = ends - np.repeat(span_bounds[:-1], np.diff(span_bounds))
        byte_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        # Node ids follow ``byte_order``. One extra node is the shared start of all spans.
        node_after_byte = np.empty(len(data), np.int64)
        start_node = len(data)
        node_after_byte[byte_order] = np.arange(len(data))

        n_arcs = np.bincount(
            np.concatenate([last_byte for last_byte, _ in matches_by_length])
        )[byte_order]
        self._first_arc = sizes_to_offsets(n_arcs)
        self._sources, self.pieces = np.empty((2, self._first_arc[-1]), np.int64)
        next_arc = self._first_arc[node_after_byte]
        for length, (last_byte, pieces) in enumerate(matches_by_length, 1):
            arcs = next_arc[last_byte]
            self._sources[arcs] = np.where(
                depth[last_byte] > length,
                node_after_byte[last_byte - length],
                start_node,
            )
            self.pieces[arcs], next_arc[last_byte] = pieces, arcs + 1
        self._targets = np.repeat(np.arange(len(data)), n_arcs)
        self._steps = list(
            pairwise([*run_starts(depth[byte_order]).tolist(), len(data)])
        )
        self._finals = node_after_byte[span_bounds[1:] - 1]
        self._final_words = word_idx[span_bounds[:-1]]
        self.words = np.repeat(word_idx[byte_order], n_arcs)

    @property
    def n_steps(self) -> int:
        """Number of steps in one pass, equal to the byte length of the longest span."""
        return len(self._steps)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all its segmentations."""
        return np.bincount(self._final_words, self._forward(weights)[self._finals])

    def expected_uses(self, weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each arc, weighting each word by ``word_counts``."""
        forward = self._forward(weights)
        node_counts = np.zeros(len(self._first_arc))
        arc_counts = np.exp(forward[self._sources] + weights - forward[self._targets])
        node_counts[self._finals] = word_counts[self._final_words]
        for low, high in reversed(self._steps):
            arcs = slice(self._first_arc[low], self._first_arc[high])
            arc_counts[arcs] *= node_counts[self._targets[arcs]]
            node_counts[self._sources[arcs]] += arc_counts[arcs]
        return arc_counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(len(self._first_arc))
        for low, high in self._steps:
            arcs = slice(self._first_arc[low], self._first_arc[high])
            path_log_probs = forward[self._sources[arcs]] + weights[arcs]
            forward[low:high] = np.logaddexp.reduceat(
                path_log_probs, self._first_arc[low:high] - arcs.start
            )
        return forward


def _uncrossed_boundaries(
    matches_by_length: list[tuple[np.ndarray, np.ndarray]], n_bytes: int
) -> np.ndarray:
    """Return the offsets from 0 to ``n_bytes`` that are not crossed by any piece matched by ``endings``."""
    first_byte = np.arange(n_bytes)
    for length, (last_byte, _) in enumerate(matches_by_length, 1):
        first_byte[last_byte] = last_byte + 1 - length
    suffix_min = np.minimum.accumulate(first_byte[::-1])[::-1]
    return np.append(np.flatnonzero(suffix_min == np.arange(n_bytes)), n_bytes)
