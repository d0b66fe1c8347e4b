"""Build a trie of shared conversation prefixes and count the tokens that prefix caching would save.

Each conversation is encoded as a *path* of turn digests, so no text is shuffled. Paths are range-partitioned into
evenly sized shards regardless of prefix boundaries, so a very common prefix or conversation spans many shards rather
than causing skew. Each shard encodes its trie as balanced parentheses and derives all subtree statistics from them.
Only nodes on a shard's first and last paths, its *spines*, can also appear in other shards. Each shard receives its
adjacent paths and emits partial aggregates for those nodes, which are then merged by summing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    lag,
    lead,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moodstream.execution import materialize, scratch_tables, task_count
from moodstream.llm.batches import (
    rows_to_batches,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    batches_to_rows,
)
from moodstream.llm.frames import text_or_empty
from moodstream.llm.parentheses import BalancedParentheses
from moodstream.session import distribute_package

DIGEST_BYTES = 16
SHARD_TURNS = 500_000
NODE_KEYS = ("conv_id", "depth")
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PARTIAL_NODE_SCHEMA = (
    "shard int, spine binary, parent_spine binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, conv_ids array<long>"
)
ENDING_DIGEST_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]
)


@dataclass(frozen=True)
class PrefixTrie:
    """Trie in which each node represents a prefix of turns and covers the conversations that start with it.

    ``nodes`` is keyed by each node's minimum ``conv_id`` and its ``depth``. It also has ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``.
    Each node saves the word count of its last turn multiplied by ``n_convs - 1``.

    ``endings`` has ``conv_id, depth, conv_ids``: the conversations that end at a node, in ascending order. A node has
    one row per shard containing such conversations, and the id ranges of those rows do not overlap.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a checksum of the sorted, comma-separated ids that end at each node.

        Partial SHA-256 hashes cannot be merged, so a node's ``endings`` rows are streamed through a single task.
        """
        conv_ids = col("conv_ids")
        chunks_df = self.endings.select(
            *NODE_KEYS,
            conv_ids[0].alias("first"),
            array_join(conv_ids.cast("array<string>"), ","),
        )
        sorted_df = (
            chunks_df.toDF(*NODE_KEYS, "first", "ids")
            .repartition(*NODE_KEYS)
            .sortWithinPartitions(*NODE_KEYS, "first")
        )
        digests_df = sorted_df.mapInArrow(
            _digest_endings, from_arrow_schema(ENDING_DIGEST_SCHEMA)
        )
        return self.nodes.join(digests_df, list(NODE_KEYS), "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the prefix trie of ``turns(conv_id, turn, role, text)``.

    Ids that appear only in ``conversations(conv_id)`` are included as conversations with no turns. Turns are compared
    by role and text, with nulls treated as empty. Words are split on ASCII whitespace. Each shard holds about
    ``shard_turns`` turns, which bounds task memory without affecting the result.

    Turns are sorted by ``turn``, nulls first, with ties broken deterministically by content. Duplicate rows count as
    separate turns. Rows with a null ``conv_id`` are dropped. Texts may have any length; a very long conversation is
    held by a single task, but only as digests. All other columns are ignored. Empty input produces no nodes.
    """
    spark = turns.sparkSession
    distribute_package(spark)
    with scratch_tables(spark, "prefix-trie") as store:
        paths_df = store(_build_paths(turns, conversations))
        n_turns = paths_df.agg(F.sum(size("n_words") + 1)).first()[0] or 0
        n_shards = max(
            task_count(spark, n_turns * DIGEST_BYTES), math.ceil(n_turns / shard_turns)
        )
        partitioned_df = paths_df.repartitionByRange(n_shards, "path", "conv_id")
        shards_df = store(partitioned_df.withColumn("shard", spark_partition_id()))
        cogrouped = shards_df.groupBy("shard").cogroup(
            store(_shard_neighbours(shards_df)).groupBy("shard")
        )
        partials_df = materialize(
            cogrouped.applyInArrow(_shard_nodes, PARTIAL_NODE_SCHEMA), "trie-shards"
        )
    return _merge_spines(partials_df)


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return ``conv_id, path, n_words``: each conversation's concatenated turn digests and per-turn word counts."""
    role = text_or_empty("role")
    text = text_or_empty()
    digest = substring(
        unhex(sha2(concat_ws(":", length(role), role, text), 256)), 1, DIGEST_BYTES
    )
    step = struct(
        "turn",
        digest.alias("digest"),
        regexp_count(text, lit(r"[^ \t-\r]+")).alias("n_words"),
    )
    steps_df = turns.select(col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps_df = steps_df.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    valid_df = steps_df.where(col("conv_id").isNotNull())
    grouped_df = valid_df.groupBy("conv_id").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    path = unhex(
        array_join(
            transform("steps.digest", lambda turn_digest: F.hex(turn_digest)), ""
        )
    )
    return grouped_df.select("conv_id", path.alias("path"), "steps.n_words")


def _shard_neighbours(shards_df: DataFrame) -> DataFrame:
    """Return ``shard, before, after``: the paths adjacent to each shard, or null at either end.

    The unpartitioned window processes only one row per shard.
    """
    bounds_df = shards_df.groupBy("shard").agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    )
    shard_window = Window.orderBy("shard")
    prev_path = lag("last").over(shard_window)
    next_path = lead("first").over(shard_window)
    return bounds_df.select(
        "shard", prev_path.alias("before"), next_path.alias("after")
    )


def _shard_nodes(rows: pa.Table, neighbours: pa.Table) -> pa.Table:
    """Return a shard's nodes in preorder. A shared node counts as a child in its first shard and as a leaf in its last."""
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    neighbour_row = neighbours.to_pylist()[0]
    paths = rows["path"].combine_chunks()
    conv_ids = rows["conv_id"].to_numpy()
    adjacent_paths = (
        pa.array([neighbour_row[side] or b""], paths.type)
        for side in ("before", "after")
    )
    lcp_before, *inner_lcp, lcp_after = _common_prefix_lengths(
        pa.concat_arrays([next(adjacent_paths), paths, next(adjacent_paths)])
    )
    lengths = pc.list_value_length(rows["n_words"]).to_numpy()
    lcp = np.array([0, *inner_lcp])

    # Each path opens the nodes past its longest common prefix (LCP) with the previous path, and closes those
    # past its LCP with the next path.
    paren_counts = np.column_stack(
        (lengths - lcp, lengths - np.append(lcp[1:], 0))
    ).ravel()
    is_open = np.concatenate(
        (
            [True],
            np.repeat(np.arange(len(paren_counts)) % 2 == 0, paren_counts),
            [False],
        )
    )
    tree = BalancedParentheses(is_open)
    opens = np.flatnonzero(is_open)
    closes = tree.find_close(opens)
    node = np.arange(len(opens))
    depth = tree.excess[opens].astype(np.int64)
    subtree_end = tree.rank_open(closes)
    parent = np.append(0, tree.rank_open(tree.enclose(opens[1:])))

    conv_offsets = sizes_to_offsets(
        np.bincount(np.cumsum(lengths - lcp), minlength=len(node))
    )
    conv_ranges = np.column_stack((conv_offsets[node], conv_offsets[subtree_end]))
    n_convs = conv_ranges[:, 1] - conv_ranges[:, 0]
    min_conv_id = np.minimum.reduceat(np.append(conv_ids, 0), conv_ranges.ravel())[::2]
    on_last_path = subtree_end == len(node)
    in_prev_shard = (node <= lcp_before) & (neighbour_row["before"] is not None)
    in_next_shard = (
        on_last_path & (depth <= lcp_after) & (neighbour_row["after"] is not None)
    )
    n_words = pc.list_flatten(rows["n_words"]).to_numpy()[
        concat_ranges(sizes_to_offsets(lengths)[:-1] + lcp, lengths - lcp)
    ]
    cumulative_savings = sizes_to_offsets(
        np.append(0, n_words) * (n_convs - 1 + in_prev_shard)
    )

    spine = np.full(len(node), None)
    for on_spine, path in ((in_prev_shard, paths[0]), (in_next_shard, paths[-1])):
        for node_idx, prefix_hash in zip(
            np.flatnonzero(on_spine), _prefix_hashes(path.as_py())
        ):
            spine[node_idx] = prefix_hash
    return pa.table(
        {
            "shard": np.full(len(node), neighbour_row["shard"], np.int32),
            "spine": pa.array(spine, pa.binary()),
            "parent_spine": pa.array(spine[parent], pa.binary(), mask=node == 0),
            "conv_id": min_conv_id,
            "depth": depth,
            "parent_conv_id": pa.array(min_conv_id[parent], mask=node == 0),
            "n_convs": n_convs,
            "n_children": np.bincount(
                parent[(node > 0) & ~in_prev_shard], minlength=len(node)
            ),
            "n_leaves": tree.rank_leaf(closes)
            - tree.rank_leaf(opens)
            - (on_last_path & in_next_shard[-1]),
            "saved_tokens": cumulative_savings[subtree_end] - cumulative_savings[node],
            "conv_ids": pa.ListArray.from_arrays(
                pa.array(conv_offsets, pa.int32()), conv_ids
            ),
        }
    )


def _common_prefix_lengths(paths: pa.Array) -> np.ndarray:
    """Return the longest common prefix length, in turns, of each pair of consecutive paths."""
    data, offsets = raw_bytes(paths)
    digests = data.view(f"V{DIGEST_BYTES}")
    starts = offsets // DIGEST_BYTES
    min_lengths = np.minimum(np.diff(starts)[:-1], np.diff(starts)[1:])
    bounds = sizes_to_offsets(min_lengths)
    mismatches = np.flatnonzero(
        digests[concat_ranges(starts[:-2], min_lengths)]
        != digests[concat_ranges(starts[1:-1], min_lengths)]
    )
    first_mismatch = np.append(mismatches, bounds[-1])[
        np.searchsorted(mismatches, bounds[:-1])
    ]
    return np.minimum(first_mismatch - bounds[:-1], min_lengths)


def _prefix_hashes(path: bytes) -> Iterator[bytes]:
    """Yield a hash of each path prefix, starting with the empty prefix, to identify nodes across shards."""
    hasher = hashlib.sha256()
    for start in range(0, len(path) + 1, DIGEST_BYTES):
        yield hasher.digest()[:DIGEST_BYTES]
        hasher.update(path[start : start + DIGEST_BYTES])


def _merge_spines(partials_df: DataFrame) -> PrefixTrie:
    """Sum the partial aggregates of spine nodes and propagate their global minimum ``conv_id`` to each shard.

    The parent lookup includes ``shard`` in the join key to avoid skew from the root's many children.
    """
    on_spine = col("spine").isNotNull()
    agg_exprs = (
        F.min("shard").alias("shard"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in SUM_COLUMNS),
    )
    merged_df = (
        partials_df.where(on_spine)
        .groupBy("spine", "parent_spine", "depth")
        .agg(*agg_exprs)
    )
    id_lookup_df = partials_df.select("spine", "shard").join(
        merged_df.select("spine", "conv_id"), "spine"
    )
    id_lookup_df = materialize(id_lookup_df, "trie-spines")

    def resolve_ids(rows: DataFrame, spine_col: str, id_col: str) -> DataFrame:
        resolved_df = rows.drop(id_col).join(
            id_lookup_df.toDF(spine_col, "shard", id_col), [spine_col, "shard"]
        )
        return rows.where(col(spine_col).isNull()).unionByName(resolved_df)

    nodes_df = partials_df.where(~on_spine).unionByName(
        merged_df, allowMissingColumns=True
    )
    return PrefixTrie(
        resolve_ids(nodes_df, "parent_spine", "parent_conv_id").select(
            *NODE_KEYS, "parent_conv_id", *SUM_COLUMNS
        ),
        resolve_ids(partials_df.where(size("conv_ids") > 0), "spine", "conv_id").select(
            *NODE_KEYS, "conv_ids"
        ),
    )


def _digest_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_ids(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[-1].encode())
        for *_, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows_by_node = groupby(batches_to_rows(batches), lambda row: row[: len(NODE_KEYS)])
    return rows_to_batches(
        ((*node_key, hash_ids(chunks)) for node_key, chunks in rows_by_node),
        ENDING_DIGEST_SCHEMA,
    )
