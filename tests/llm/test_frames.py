from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, when

from moodstream.llm import frames
from moodstream.operators.skew import aggregate_for_skew_join
from moodstream.session import settings


@pytest.mark.parametrize(
    ("n_words", "most_passing"), [(frames.FILTER_WORDS, 210), (2, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_passing
):
    monkeypatch.setattr(frames, "FILTER_WORDS", n_words)
    matched_ids = [
        row.id
        for row in frames.bloom_semi_join(
            spark.range(20_000), "id", spark.range(0, 20_000, 100)
        ).collect()
    ]
    assert (
        set(range(0, 20_000, 100)) <= set(matched_ids)
        and len(set(matched_ids)) == len(matched_ids) <= most_passing
    )


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark):
    skewed_df = spark.range(30_000, numPartitions=6).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    joined_df = skewed_df.join(
        aggregate_for_skew_join(skewed_df, "key", count("*").alias("n")), "key"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, skew_join_conf):
        assert (
            sorted(row.n for row in joined_df.collect())
            == [1] * 20_000 + [10_000] * 10_000
        )
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
