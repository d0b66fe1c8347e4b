from __future__ import annotations

import bisect
import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, create_map, lit, xxhash64

from moodstream.llm import queries
from moodstream.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm import made_up


def assert_contiguous_ranges(rows):
    loads = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    return loads


def test_keys_skip_only_full_shards_clockwise_from_ring_position(spark):
    ring = HashRing(5, points_per_shard=3, slack=0.1)
    keys_df = spark.range(2000).select(
        col("id").alias("doc_id"), xxhash64("id").alias("position")
    )
    rows = assign_shards(keys_df, ring, cell_rows=50).collect()
    loads = assert_contiguous_ranges(rows)
    capacity = math.ceil(1.1 * 2000 / 5)
    assert max(loads.values()) == capacity
    n_moved = 0
    for row in rows:
        start = bisect.bisect_left(ring.points, (row.position, -1))
        clockwise_shards = [
            shard for _, shard in ring.points[start:] + ring.points[:start]
        ]
        skipped_shards = clockwise_shards[: clockwise_shards.index(row.shard)]
        assert all(loads[shard] == capacity for shard in skipped_shards)
        n_moved += bool(skipped_shards)
    assert 0 < n_moved < 1000


def reference_ring_assignment(ring, positions):
    """Assign keys clockwise to shards with capacity. An oversubscribed shard samples evenly from its queue."""
    capacities = ring.capacities(len(positions))
    shard_keys = [[] for _ in range(ring.n_shards)]
    pending = defaultdict(list)
    for key, position in sorted(positions.items()):
        pending[
            bisect.bisect_left(ring.points, (position, -1)) % len(ring.points)
        ].append(key)
    while any(pending.values()):
        queues = defaultdict(list)
        for arc in sorted(pending):
            clockwise_shards = (
                shard for _, shard in ring.points[arc:] + ring.points[:arc]
            )
            queues[
                next(s for s in clockwise_shards if len(shard_keys[s]) < capacities[s])
            ] += [arc] * len(pending[arc])
        for shard, queue in queues.items():
            free_slots = capacities[shard] - len(shard_keys[shard])
            for i, arc in enumerate(queue):
                if (i + 1) * free_slots // len(queue) > i * free_slots // len(queue):
                    shard_keys[shard].append(pending[arc].pop(0))
    return {
        key: (shard, slot)
        for shard, keys in enumerate(shard_keys)
        for slot, key in enumerate(keys)
    }


@pytest.mark.parametrize(
    "ring", [HashRing(8), HashRing(5, points_per_shard=3, slack=0.1)]
)
def test_shards_and_slots_match_reference(spark, ring):
    keys_df = spark.range(3001).select(
        col("id").alias("doc_id"), xxhash64("id").alias("position")
    )
    actual = {
        row.doc_id: (row.shard, row.slot)
        for row in assign_shards(keys_df, ring).collect()
    }
    assert actual == reference_ring_assignment(ring, dict(keys_df.collect()))


def test_adding_a_shard_reassigns_few_keys(spark):
    keys_df = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = (
        dict(assign_shards(keys_df, HashRing(n)).select("doc_id", "shard").collect())
        for n in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) < 20_000 * (1 / 9 + 0.1)


def test_edge_case_rows_and_hot_key_are_balanced_and_round_trip(spark, tmp_path):
    rows = (
        [(7, f"copy {i}") for i in range(100)]
        + [(i, "same") for i in range(200)]
        + made_up.make_edge_case_rows(500)
    )
    docs_df = made_up.make_documents_df(spark, [*rows, (900, "long " * 200_000)])
    docs_df = docs_df.withColumn(
        "tags", create_map(lit("kind"), lit("made up"))
    ).withColumn("shard", lit("old"))
    actual = write_shards(
        assign_shards(docs_df, HashRing(8), cell_rows=10), str(tmp_path / "shards")
    ).collect()
    loads = assert_contiguous_ranges(actual)
    assert len(loads) == 8 and max(loads.values()) - min(loads.values()) <= 1
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        [*rows, (900, "long " * 200_000)]
    )
    assert all(map(made_up.keeps_clashing_columns, actual))
    repartitioned = assign_shards(
        docs_df.repartition(7), HashRing(8), cell_rows=10
    ).collect()
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in repartitioned} == {
        (r.doc_id, r.text, r.shard, r.slot) for r in actual
    }


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    docs_df = made_up.make_documents_df(spark, [(i, None) for i in range(n_rows)])
    actual = write_shards(
        assign_shards(docs_df, HashRing(8)), str(tmp_path / "shards")
    ).collect()
    assert list(assert_contiguous_ranges(actual).values()) == [1] * n_rows


def test_stored_documents_are_sharded_evenly(spark, data_dir):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.shard_documents(spark, data_dir).collect()
    assert set(assert_contiguous_ranges(rows).values()) == {len(texts) // 8}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
