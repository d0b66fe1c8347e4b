"""Tests for skew handling: joins on hot word and text keys must not overload a single task."""

from __future__ import annotations

from pyspark.sql.functions import array, col, concat, lit, when

from moodstream.execution import create_local_df
from moodstream.models.word_vectors import WordVectors
from moodstream.operators.skew import SkewAwareLookup
from moodstream.session import settings
from tests.samples import collect_sorted_rows

# Lower the thresholds so that AQE treats a partition of a few thousand rows as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def test_skew_join_splits_hot_text_key_across_tasks(spark):
    vector_rows = [(f"word{i}", 1, [float(i)]) for i in range(200)]
    vectors = WordVectors(
        1,
        create_local_df(
            spark, vector_rows, "word string, n_occurrences long, vector array<double>"
        ),
    )
    word_col = concat(
        lit("word"), when(col("id") < 200, col("id")).otherwise(7).cast("string")
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        means_df = vectors.with_means(
            spark.range(0, 20_000, 1, 8).withColumn("tokens", array(word_col))
        )
        assert all(
            row.mean == [row.id if row.id < 200 else 7] for row in means_df.collect()
        )
        assert (
            "SortMergeJoin(skew=true) [text_key"
            in means_df._jdf.queryExecution().executedPlan().toString()
        )


def test_lookup_broadcasts_frequent_keys_within_byte_limit(spark):
    lookup_df = spark.range(1, 1001).selectExpr(
        "id AS key", "-id AS value", "1000000 div id AS uses"
    )
    lookup = SkewAwareLookup.of(lookup_df, "uses", lit(100), max_bytes=5000)
    frequent_keys = collect_sorted_rows(lookup_df.filter(lookup.is_frequent), "key")
    assert lookup.has_rare_keys and frequent_keys == [(key,) for key in range(1, 7)]

    pairs = [(1, 2), (1, 900), (900, 1), (800, 900), (1, 5000), (None, 2)]
    pairs_df = create_local_df(spark, pairs, "one long, other long")
    joined_df = lookup.attach(
        pairs_df, {"first": "one", "second": "other"}, lookup_df, "key", "value"
    )
    assert collect_sorted_rows(joined_df, "one", "other", "first", "second") == sorted(
        (a, b, -a, -b) for a, b in pairs[:4]
    )


def test_lookup_with_only_frequent_keys_joins_without_shuffle(spark):
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS value", "1 AS uses")
    joined_df = SkewAwareLookup.of(lookup_df, "uses", lit(100)).attach(
        spark.range(100), {"found": "id"}, lookup_df, "key", "value"
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert len(joined_df.collect()) == 10
        assert (
            "hashpartitioning"
            not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
