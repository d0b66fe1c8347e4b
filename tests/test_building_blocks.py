"""Tests for lookups, array helpers, ranking, splits and driver-side size limits."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, raise_error, spark_partition_id

from moodstream import execution, session
from moodstream.execution import TooManyRowsError, create_local_df
from moodstream.functions import arrays, lookups, splits, times
from moodstream.operators import copies, ranking
from tests.samples import timestamp_at, collect_sorted_rows


def test_lookup_maps_known_keys_and_returns_null_otherwise(spark):
    mapping = {f'w{i}é"': i / 3 for i in range(5000)}
    keys_df = create_local_df(
        spark, [(key,) for key in [*mapping, "other", "", None]], "key string"
    )
    actual = dict(
        keys_df.select(
            "key", lookups.build_lookup(mapping, "double")(col("key"))
        ).collect()
    )
    assert actual == {**mapping, "other": None, "": None, None: None}
    assert keys_df.filter(
        lookups.build_lookup({}, "int")(col("key")).isNotNull()
    ).isEmpty()


def test_rejects_oversized_tables(spark):
    with pytest.raises(TooManyRowsError):
        lookups.constant_array(range(lookups.MAX_ENTRIES + 1), "int")
    with pytest.raises(TooManyRowsError, match="at most 9 things"):
        execution.collect_bounded(spark.range(10), 9, "things")
    assert len(execution.collect_bounded(spark.range(10), 10, "things")) == 10


@pytest.mark.parametrize("values", [[], ["a"], ["b", "a", "b", "c", "b", "a"]])
def test_value_counts_matches_counter(spark, values):
    [counts] = (
        create_local_df(spark, [(values,)], "v array<string>")
        .select(arrays.value_counts(col("v")))
        .first()
    )
    assert [tuple(entry) for entry in counts] == sorted(Counter(values).items())


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    edge_cases = [
        timestamp_at(microseconds=-1),
        timestamp_at(hours=23, minutes=59),
        timestamp_at(days=-30000, minutes=1),
    ]
    df = create_local_df(spark, zip(edge_cases), "t timestamp")
    assert collect_sorted_rows(
        df.select(
            times.utc_day(col("t")).alias("d"), times.utc_hour(col("t")).alias("h")
        )
    ) == [
        (timestamp_at(days=-30000).date(), timestamp_at(days=-30000)),
        (date(2024, 2, 29), timestamp_at(hours=-1)),
        (date(2024, 3, 1), timestamp_at(hours=23)),
    ]


def test_split_bucket_depends_only_on_key(spark):
    keys = [-5, 0, 1, 2**63 - 1, *range(100, 200)]
    df = create_local_df(spark, [(key,) for key in keys], "id bigint").repartition(7)
    expected = [
        (key, int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100)
        for key in sorted(keys)
    ]
    assert (
        collect_sorted_rows(df.select("id", splits.split_bucket(col("id")))) == expected
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_handles_skewed_groups(spark, k):
    df = spark.range(6000).select(
        (col("id") < 10).alias("small"), (col("id") * 7 % 6000).alias("value")
    )
    ranked = collect_sorted_rows(
        ranking.top_k_per_group(df, ["small"], [desc("value")], k),
        "small",
        "rank",
        "value",
    )
    for is_small in (False, True):
        values = sorted(
            (i * 7 % 6000 for i in range(6000) if (i < 10) == is_small), reverse=True
        )
        assert [row[1:] for row in ranked if row[0] == is_small] == list(
            enumerate(values[:k], start=1)
        )


def test_repeat_rows_across_chunks(spark):
    df = create_local_df(
        spark, [("a", 1), ("b", 10), ("c", 23)], "key string, n bigint"
    )
    assert Counter(
        row.key for row in copies.repeat_rows(df, "n", chunk=10).collect()
    ) == {"a": 1, "b": 10, "c": 23}


def test_collapsed_duplicates_expand_to_original_rows_across_partitions(spark):
    edge_cases = [
        (None, None, None),
        (timestamp_at(), "", 0.0),
        (timestamp_at(), "", -0.0),
        (timestamp_at(), None, float("nan")),
    ] * 2
    df = create_local_df(
        spark,
        edge_cases + [(timestamp_at(), "good", 1.0)] * 4000,
        "t timestamp, text string, x double",
    ).coalesce(1)
    with session.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        collapsed_df = copies.collapse_duplicates(df, "n")
        repeated = (
            copies.repeat_rows(collapsed_df, "n")
            .withColumn("task", spark_partition_id())
            .drop("n")
            .collect()
        )
        assert collapsed_df.count() == 4 + 41
    assert Counter(repr(row[:3]) for row in repeated) == Counter(
        repr(tuple(row)) for row in df.collect()
    )
    assert max(Counter(row.task for row in repeated).values()) < len(repeated) / 3


def test_only_small_tables_get_broadcast_hint(spark):
    def has_broadcast_hint(max_rows):
        plan = execution.broadcast_if_small(spark.range(5), max_rows)._jdf.logicalPlan()
        return "broadcast" in plan.toString().lower()

    assert has_broadcast_hint(5) and not has_broadcast_hint(4)


def test_settings_are_restored_after_error(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), session.settings(
        spark, {key: 77, "moodstream.made.up": "x"}
    ):
        assert spark.conf.get(key) == "77"
        raise KeyError
    assert (spark.conf.get(key), spark.conf.get("moodstream.made.up", None)) == (
        original_value,
        None,
    )


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    first = session.create_scratch_dir(spark, "test")
    second = session.create_scratch_dir(spark, "test")
    root = (
        spark.conf.get(session.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        first != second
        and first.startswith(root)
        and Path(first.removeprefix("file:")).is_dir()
    )


def test_scratch_tables_are_written_concurrently_and_propagate_errors(spark):
    (conf_key,) = execution.RELEASE_SHUFFLE_FILES
    original_value = spark.conf.get(conf_key)
    failing_df = spark.range(1).select(raise_error("no luck").cast("int").alias("id"))
    with execution.scratch_tables(spark, "test") as store:
        with store.meanwhile(spark.range(3)) as ok_future, store.meanwhile(
            failing_df
        ) as failing_future:
            stored_df = store(spark.range(2))
        assert ok_future.done() and (ok_future.result().count(), stored_df.count()) == (
            3,
            2,
        )
        with pytest.raises(Exception, match="no luck"):
            failing_future.result()
    assert spark.conf.get(conf_key) == original_value


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.create_scratch_dir(cluster_session, "test")
