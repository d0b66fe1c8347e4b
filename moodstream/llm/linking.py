"""Link similar documents within candidate groups without enumerating all pairs.

Each task compares the documents in one tile, skips pairs that are already connected, and returns a spanning forest.
A group too large for one tile is split into blocks, and one anchor document is replicated to every block. Documents
connected to the anchor need not be compared with each other. The first anchor is the smallest id. If many documents
remain unmerged, the highest-degree document of the largest component becomes the next anchor, and this repeats while
it makes enough progress. Large clusters of near-duplicates therefore take linear time. Finally, documents outside the
largest component are compared with every block so that no edge is missed, at a cost of their count times the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from moodstream.llm.batches import rows_to_batches, batches_to_rows
from moodstream.llm.components import Materializer
from moodstream.llm.frames import hash_bucket
from moodstream.operators.skew import aggregate_for_skew_join

# Takes a tile's payloads and returns a vectorized predicate that tests one member against several candidates.
Comparison = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]

TILE_KEYS = ("group", "block", "other_block")
FOREST_SCHEMA = pa.schema([(name, pa.int64()) for name in ("group", "doc_id", "root")])
SHRINK_RATIO_THRESHOLD = 0.75  # try another anchor only if the last left at most this fraction of the unmerged blocks


@dataclass(frozen=True)
class BlockSize:
    """Approximate row and byte limits for one block of a group."""

    rows: int
    bytes: int = 4 << 20

    def count(self, n_rows: Column, n_bytes: Column) -> Column:
        """Return the number of blocks needed for ``n_rows`` and ``n_bytes``."""
        return greatest(ceil(n_rows / self.rows), ceil(n_bytes / self.bytes)).cast(
            "int"
        )


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparison: Comparison,
    block_size: BlockSize,
    store: Materializer,
) -> DataFrame:
    """Return ``doc_id, root`` edges spanning the connected components of similar documents in each group.

    ``members`` has columns ``group, doc_id, n_bytes`` and ``payloads`` has columns ``doc_id, payload``.
    """
    n_blocks = block_size.count(F.count("*"), F.sum("n_bytes")).alias("n_blocks")
    n_unmerged = col("n_loose_blocks")
    group_stats = aggregate_for_skew_join(
        members,
        "group",
        F.count("*").alias("n_members"),
        F.min("doc_id").alias("anchor"),
        n_blocks,
    )
    anchored = store(
        members.join(group_stats.filter(col("n_members") > 1), "group").drop(
            "n_members"
        )
    ).withColumns(
        {
            "known_root": col("doc_id"),
            "was_anchor": lit(False),
            "n_loose_before": lit(float("inf")),
        }
    )
    forests = [
        store(_span_tiles(_anchored_tiles(anchored, lit(True)), payloads, comparison))
    ]
    final_pass_inputs = []
    anchored = anchored.filter(col("n_blocks") > 1)
    while not anchored.isEmpty():
        if final_pass_inputs:
            forests.append(
                store(
                    _span_tiles(
                        _anchored_tiles(anchored, _is_anchor()), payloads, comparison
                    )
                )
            )
        reanchored = store(_with_next_anchor(anchored, forests[-1], block_size))
        should_continue = (
            col("anchor").isNotNull()
            & (n_unmerged > 1)
            & (n_unmerged <= SHRINK_RATIO_THRESHOLD * col("n_loose_before"))
        )
        final_pass_inputs.append(reanchored.filter(~should_continue & (n_unmerged > 0)))
        anchored = (
            reanchored.filter(should_continue)
            .withColumn("n_loose_before", n_unmerged)
            .drop("n_loose_blocks", "main")
        )
    if final_pass_inputs:
        forests.append(
            store(
                _span_tiles(
                    _unmerged_tiles(reduce(DataFrame.unionByName, final_pass_inputs)),
                    payloads,
                    comparison,
                )
            )
        )
    return reduce(DataFrame.union, forests).select("doc_id", "root")


def _anchored_tiles(members: DataFrame, asks: Column) -> DataFrame:
    """Build one tile per block, replicating the group's anchor to each."""
    blocks = when(_is_anchor(), _all_blocks("n_blocks")).otherwise(
        array(_assigned_block())
    )
    tiles = members.withColumn("block", explode(blocks))
    return tiles.withColumns(
        {"other_block": lit(0), "asks": asks, "is_anchor": _is_anchor()}
    )


def _unmerged_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each block of a group with each block of its members outside the ``main`` component."""
    unmerged = members.filter(col("known_root") != col("main")).withColumn(
        "block", explode(_all_blocks("n_blocks"))
    )
    queries = unmerged.withColumns(
        {"other_block": hash_bucket(col("n_loose_blocks"), "doc_id"), "asks": lit(True)}
    )
    candidates = members.withColumns({"block": _assigned_block(), "asks": lit(False)})
    candidates = candidates.withColumn(
        "other_block", explode(_all_blocks("n_loose_blocks"))
    )
    return queries.unionByName(candidates).withColumn("is_anchor", lit(False))


def _with_next_anchor(
    members: DataFrame, forest: DataFrame, block_size: BlockSize
) -> DataFrame:
    """Update ``known_root``, and add each group's ``main`` component and unmerged block count (``n_loose_blocks``).

    Sets ``anchor`` to the root of the largest non-singleton component with no previous anchor, or null if none exists.
    """
    roots = aggregate_for_skew_join(
        forest.withColumn("old", struct("group", "doc_id")),
        "old",
        F.min("root").alias("root"),
    )
    roots = roots.select("old.*", "root").withColumnRenamed("doc_id", "known_root")
    updates = {
        "known_root": coalesce("root", "known_root"),
        "was_anchor": col("was_anchor") | _is_anchor(),
    }
    relabelled = (
        members.join(roots, ["group", "known_root"], "left")
        .withColumns(updates)
        .drop("root", "anchor")
    )
    components = relabelled.groupBy("group", "known_root").agg(
        F.count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("was_anchor").alias("was_anchor"),
    )
    component = struct("n_rows", "n_bytes", "known_root")
    largest = F.max(component)
    largest_unanchored = F.max(
        when(~col("was_anchor") & (col("n_rows") > 1), component)
    )
    n_unmerged = block_size.count(
        F.sum("n_rows") - largest.n_rows, F.sum("n_bytes") - largest.n_bytes
    ).alias("n_loose_blocks")
    group_stats = aggregate_for_skew_join(
        components,
        "group",
        largest.known_root.alias("main"),
        largest_unanchored.known_root.alias("anchor"),
        n_unmerged,
    )
    return relabelled.join(group_stats, "group")


def _is_anchor() -> Column:
    return col("doc_id") == col("anchor")


def _assigned_block() -> Column:
    return hash_bucket(col("n_blocks"), "group", "doc_id")


def _all_blocks(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _span_tiles(
    tiles: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return ``group, doc_id, root`` for each edge found in the tiles that ``known_root`` does not already imply."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            (tile_key[0], *edge)
            for tile_key, members in groupby(
                batches_to_rows(batches), lambda row: row[: len(TILE_KEYS)]
            )
            for edge in _spanning_links(
                (row[len(TILE_KEYS) :] for row in members), comparison
            )
        )
        return rows_to_batches(edges, FOREST_SCHEMA)

    enriched = tiles.join(payloads, "doc_id").select(
        *TILE_KEYS, "known_root", "asks", "is_anchor", "payload"
    )
    sorted_tiles = enriched.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "known_root"
    )
    return sorted_tiles.mapInArrow(link_partition, "group long, doc_id long, root long")


def _spanning_links(
    members: Iterable[tuple], comparison: Comparison
) -> set[tuple[int, int]]:
    """Merge the components within a tile and return ``(known root, new root)`` for each root that changed.

    A component takes the anchor's root if it contains the anchor, otherwise that of its highest-degree member.
    """
    known_roots, is_query, is_anchor, payloads = zip(*members)
    roots = np.array(known_roots)
    unvisited = np.ones(len(is_query), bool)
    are_similar = comparison(list(payloads))
    degrees = np.where(is_anchor, np.inf, 0)
    for query in np.flatnonzero(is_query).tolist():
        unvisited[query] = False
        candidates = np.flatnonzero(unvisited & (roots != roots[query]))
        if len(candidates) and len(
            matches := candidates[are_similar(query, candidates)]
        ):
            degrees[query] += len(matches)
            degrees[matches] += 1
            roots[np.isin(roots, roots[matches])] = roots[query]
    new_roots = {
        roots[i]: known_roots[i] for i in np.argsort(degrees, kind="stable").tolist()
    }
    return {
        (old_root, new_roots[root])
        for old_root, root in zip(known_roots, roots.tolist())
        if old_root != new_roots[root]
    }
