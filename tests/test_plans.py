"""Tests for the physical plan properties the library relies on to scale."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from moodstream.functions.text import LETTER_RUN
from moodstream.functions.times import day_start
from moodstream.plans.directory import discover_queries
from moodstream.session import settings
from moodstream.sources.tables import Tables

ROW_WISE_QUERIES = [
    "clean_text",
    "explode_words",
    "score_batch",
    "count_vectors",
    "tf_idf",
    "hashed_tf_idf",
]
AGGREGATION_QUERIES = [
    "top_words",
    "trending_words",
    "approx_distinct_words",
    "stop_word_candidates",
    "explain_predictions",
    "top_words_by_sentiment",
    "tag_sentiment",
    "author_sentiment",
    "negative_spikes",
    "vocabulary_coverage",
    "approx_margin_quantiles",
    "model_disagreement",
]


def get_executed_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_WISE_QUERIES + AGGREGATION_QUERIES)
def test_text_is_cleaned_once_without_python_udfs(spark, awkward_dir, name):
    plan = get_executed_plan(discover_queries()[name](spark, awkward_dir))
    assert plan.count(LETTER_RUN) == 1
    assert not any(
        node in plan
        for node in ("Python", "CartesianProduct", "NestedLoopJoin", "from_json")
    )
    assert ("Exchange" in plan) == (name in AGGREGATION_QUERIES)


@pytest.mark.parametrize("name", ["trending_words", "top_words_by_sentiment"])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert "row_number(), 10, Partial" in get_executed_plan(
        discover_queries()[name](spark, awkward_dir)
    )


def test_top_words_uses_column_pruning_and_partial_aggregation(spark, awkward_dir):
    plan = get_executed_plan(discover_queries()["top_words"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<value:string>" in plan
        and "partial_count" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_date_filter_is_pushed_down_to_scan(spark, data_dir):
    recent_df = (
        Tables(spark, data_dir)
        .posts()
        .filter(col("received_at") >= day_start(date(2024, 3, 10)))
    )
    assert "GreaterThanOrEqual(received_at" in get_executed_plan(recent_df)
