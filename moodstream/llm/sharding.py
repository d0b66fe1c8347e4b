"""Assign rows to shards using consistent hashing with virtual nodes and bounded loads.

Each shard has many virtual nodes (points) on a ring, and a key maps to the first one at or after its hash. No shard
exceeds its capacity: overflow keys move clockwise to the next shard with spare capacity. This guarantees
bounded loads, and most keys keep their shard when a shard or some rows are added.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from moodstream.execution import collect_bounded, create_local_df
from moodstream.llm.frames import hash_bucket, unused_name

MAX_POINTS = 1 << 18


class SlotRange(NamedTuple):
    """Maps ``size`` keys of an arc, starting at ``first_rank``, to shard slots starting at ``first_slot``."""

    arc: int
    first_rank: int
    size: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded loads.

    ``slack`` is the fraction by which a shard may exceed the mean load. With zero slack, loads differ by at most one.
    """

    n_shards: int
    points_per_shard: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.n_shards, self.points_per_shard) < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs at least one shard and point, and its slack cannot be negative."
            )
        if self.n_shards * self.points_per_shard > MAX_POINTS:
            raise ValueError(
                f"A ring has at most {MAX_POINTS:,} points; use fewer for each shard."
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """Virtual nodes as ``(position, shard)`` in clockwise order. Positions do not depend on other shards."""

        def hash_vnode(shard: int, vnode: int) -> int:
            return int.from_bytes(
                hashlib.sha256(f"{shard}:{vnode}".encode()).digest()[:8],
                "big",
                signed=True,
            )

        vnodes = range(self.points_per_shard)
        return sorted(
            (hash_vnode(shard, vnode), shard)
            for shard in range(self.n_shards)
            for vnode in vnodes
        )

    def arc_of(self, key: Column) -> Column:
        """Return the index of the first virtual node at or after the key's hash, using binary search."""
        positions = split(
            lit(",".join(str(position) for position, _ in self.points)), ","
        ).cast("array<long>")
        strides = lit(
            [1 << power for power in reversed(range(len(self.points).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(positions, index + stride - 1) < xxhash64(key), index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance) % len(self.points)

    def capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [
                math.ceil((1 + self.slack) * n_rows / self.n_shards)
            ] * self.n_shards
        return [
            n_rows // self.n_shards + (shard < n_rows % self.n_shards)
            for shard in range(self.n_shards)
        ]

    def route(self, arc_sizes: Mapping[int, int]) -> list[SlotRange]:
        """Assign each arc's keys to shard slot ranges, using only the per-arc key counts.

        In each round, every arc's unassigned keys target the next shard with spare capacity. An oversubscribed
        shard accepts a proportional share from each arc and is then full, so few rounds are needed.
        """
        capacities = self.capacities(sum(arc_sizes.values()))
        loads = [0] * self.n_shards
        n_assigned = dict.fromkeys(sorted(arc_sizes), 0)
        slot_ranges = []
        while pending_arcs := [
            arc for arc in n_assigned if n_assigned[arc] < arc_sizes[arc]
        ]:
            next_available = self._next_open(
                [load < capacity for load, capacity in zip(loads, capacities)]
            )
            arcs_by_shard: dict[int, list[int]] = {}
            for arc in pending_arcs:
                arcs_by_shard.setdefault(next_available[arc], []).append(arc)
            for shard, arcs in arcs_by_shard.items():
                requested = [arc_sizes[arc] - n_assigned[arc] for arc in arcs]
                for arc, size in zip(
                    arcs,
                    _allocate_proportionally(
                        requested, capacities[shard] - loads[shard]
                    ),
                ):
                    if size:
                        slot_ranges.append(
                            SlotRange(arc, n_assigned[arc], size, shard, loads[shard])
                        )
                        n_assigned[arc] += size
                        loads[shard] += size
        return slot_ranges

    def _next_open(self, has_capacity: Sequence[bool]) -> list[int]:
        """Return the first shard with spare capacity at or after each virtual node."""
        next_shard = next(shard for _, shard in self.points if has_capacity[shard])
        next_available = []
        for _, shard in reversed(self.points):
            next_shard = shard if has_capacity[shard] else next_shard
            next_available.append(next_shard)
        return next_available[::-1]


def assign_shards(
    df: DataFrame, ring: HashRing, key: str = "doc_id", cell_rows: int = 20_000
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous zero-based row index within the shard.

    Rows are ranked within their arc in hash buckets (cells) of about ``cell_rows`` rows, so no task processes a
    whole shard, and they are shuffled once. Only one count per virtual node is collected to the driver. The result
    is independent of row order and partitioning; ``df`` must return the same rows each time it is evaluated.

    Every row gets a unique slot. Null is hashed like any other key. Rows with equal keys map to the same virtual
    node, are distributed across cells by their other values, and overflow as usual. Existing columns named
    ``shard`` or ``slot`` are replaced, and all others pass through. Load is measured in rows, regardless of text
    length. Empty input yields empty output.
    """
    passthrough_cols = [
        df[f"`{name}`"] for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    arc_col, cell_col, hash_col, offset_col, rank_col, range_col = (
        unused_name(df.columns, name)
        for name in ("arc", "cell", "content", "before", "rank", "stretch")
    )
    with_arc_df = df.withColumn(arc_col, ring.arc_of(col(key)))
    arc_sizes = dict(
        collect_bounded(with_arc_df.groupBy(arc_col).count(), len(ring.points), "arcs")
    )
    n_cells = max(1, math.ceil(max(arc_sizes.values(), default=0) / cell_rows))

    row_hash = xxhash64(*(_hashable(df, name) for name in df.columns))
    with_cell_df = with_arc_df.withColumn(hash_col, row_hash).withColumn(
        cell_col, hash_bucket(n_cells, hash_col)
    )
    preceding_cells = (
        Window.partitionBy(arc_col)
        .orderBy(cell_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cell_offsets_df = (
        with_cell_df.groupBy(arc_col, cell_col)
        .agg(count("*").alias(offset_col))
        .withColumn(
            offset_col, coalesce(F.sum(offset_col).over(preceding_cells), lit(0))
        )
    )
    rank_in_cell = (
        row_number().over(Window.partitionBy(arc_col, cell_col).orderBy(key, hash_col))
        - 1
    )
    ranked_df = with_cell_df.withColumn(rank_col, rank_in_cell).join(
        cell_offsets_df, [arc_col, cell_col]
    )

    routes_df = create_local_df(
        df.sparkSession,
        ring.route(arc_sizes),
        ", ".join(f"{f} long" for f in SlotRange._fields),
    )
    routes_df = broadcast(routes_df.select(struct(*SlotRange._fields).alias(range_col)))
    slot_range = col(range_col)
    slot_offset = col(offset_col) + col(rank_col) - col(range_col).first_rank
    routed_df = ranked_df.join(
        routes_df,
        (col(arc_col) == slot_range.arc)
        & (slot_offset >= 0)
        & (slot_offset < slot_range["size"]),
    )
    return routed_df.select(
        *passthrough_cols,
        slot_range.shard.cast("int").alias("shard"),
        (slot_range.first_slot + slot_offset).alias("slot"),
    )


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet files partitioned by ``shard`` to ``path``, which must not exist, and read them back."""
    assigned_df.write.partitionBy("shard").parquet(path)
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)


def _allocate_proportionally(requested: Sequence[int], capacity: int) -> list[int]:
    """Split ``capacity`` into integer shares proportional to ``requested``, or return the requested sizes if they fit."""
    total, cumulative, shares = sum(requested), 0, []
    for size in requested:
        shares.append(
            size
            if total <= capacity
            else (cumulative + size) * capacity // total
            - cumulative * capacity // total
        )
        cumulative += size
    return shares


def _hashable(df: DataFrame, name: str) -> Column:
    """Return the column, cast to string if its type contains a map, since Spark cannot hash maps."""
    column = col(f"`{name}`")
    return (
        column.cast("string")
        if "map<" in df.schema[name].dataType.simpleString()
        else column
    )
