"""Balanced parentheses representation of an ordered tree, navigated with a range min-max tree over the excess."""

from __future__ import annotations

import numpy as np

from moodstream.llm.batches import sizes_to_offsets

BLOCK = 16


class BalancedParentheses:
    """Tree encoded by ``is_open``, which is true at each node's opening parenthesis and false at its closing one.

    A node is identified by its opening position. The *excess* at a position is the number of unclosed parentheses
    before it. It changes in steps of one, so a block of positions contains every value between its minimum and
    maximum. These bounds are stored for each level of a block hierarchy, letting a search skip blocks that cannot
    contain its target. All methods take arrays of positions.
    """

    def __init__(self, is_open: np.ndarray):
        self.excess = sizes_to_offsets(np.where(is_open, 1, -1)).astype(np.int32)
        self._leaves_before = sizes_to_offsets(is_open[:-1] & ~is_open[1:])
        self._levels = []
        min_excess = max_excess = self.excess
        while len(min_excess) > 1:
            min_excess = _split_into_blocks(min_excess)
            max_excess = _split_into_blocks(max_excess)
            self._levels.append((min_excess, max_excess))
            min_excess = min_excess.min(axis=1)
            max_excess = max_excess.max(axis=1)

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return the position of each node's matching closing parenthesis."""
        return self._search(0, nodes, self.excess[nodes], direction=1) - 1

    def enclose(self, nodes: np.ndarray) -> np.ndarray:
        """Return the parent of each node. ``nodes`` must not include the root."""
        return self._search(0, nodes, self.excess[nodes] - 1, direction=-1)

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses before each position. For a node, this is its preorder index."""
        return (positions + self.excess[positions]) // 2

    def rank_leaf(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, or ``()`` pairs, that start before each position."""
        return self._leaves_before[positions]

    def _search(
        self, level: int, starts: np.ndarray, targets: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the nearest entry of ``level`` past each start, in ``direction``, whose excess range contains the target."""
        min_excess, max_excess = self._levels[level]

        def contains_excess(blocks: np.ndarray, excess: np.ndarray) -> np.ndarray:
            return (min_excess[blocks] <= excess[:, None]) & (
                excess[:, None] <= max_excess[blocks]
            )

        blocks, offsets = np.divmod(starts, BLOCK)
        hits = contains_excess(blocks, targets) & (
            direction * np.arange(BLOCK) > direction * offsets[:, None]
        )
        if len(misses := np.flatnonzero(~hits.any(axis=1))):
            blocks[misses] = self._search(
                level + 1, blocks[misses], targets[misses], direction
            )
            hits[misses] = contains_excess(blocks[misses], targets[misses])
        return (
            blocks * BLOCK
            + np.arange(BLOCK)[::direction][hits[:, ::direction].argmax(axis=1)]
        )


def _split_into_blocks(values: np.ndarray) -> np.ndarray:
    return np.pad(values, (0, -len(values) % BLOCK), "edge").reshape(-1, BLOCK)
