"""Tests for approximate reports, and for edge cases of exact reports that small tables do not cover."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from moodstream.operators import sentiment
from moodstream.plans import live, scoring, sql, word_reports
from moodstream.session import settings
from moodstream.sources.tables import Tables
from tests import brute_force, comparing, samples
from tests.samples import timestamp_at, make_post, collect_sorted_rows


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(spark, request):
    return Tables(spark, request.getfixturevalue(request.param))


def group_tokens_by_day(tables):
    stop_words = tables.cleaner().stop_words
    docs_by_day = defaultdict(list)
    for received_at, value in collect_sorted_rows(
        tables.read("posts"), "received_at", "value"
    ):
        if tokens := brute_force.tokens(value, stop_words):
            docs_by_day[received_at.astimezone(samples.START.tzinfo).date()].append(
                tokens
            )
    return docs_by_day


def test_distinct_word_estimates_are_within_five_percent(tables):
    docs_by_day = group_tokens_by_day(tables)
    seen_words = set()
    report = collect_sorted_rows(
        word_reports.approx_distinct_words(tables.spark, tables.data_dir)
    )
    assert [row[0] for row in report] == sorted(docs_by_day)
    for day, n_tokens, daily_distinct, cumulative_distinct in report:
        words = [word for doc in docs_by_day[day] for word in doc]
        seen_words.update(words)
        assert n_tokens == len(words)
        assert (daily_distinct, cumulative_distinct) == pytest.approx(
            (len(set(words)), len(seen_words)), rel=0.05, abs=2
        )


def test_margin_quantiles_are_observed_values_within_rank_tolerance(tables):
    model = tables.current_model()
    docs_by_day = group_tokens_by_day(tables)
    report = collect_sorted_rows(
        scoring.approx_margin_quantiles(tables.spark, tables.data_dir)
    )
    assert len(report) == 5 * len(docs_by_day)
    for day, q, n_rows, margin in report:
        margins = sorted(
            model.intercept + sum(model.weights.get(word, 0) for word in doc)
            for doc in docs_by_day[day]
        )
        min_rank = bisect_left(margins, margin) + 1
        max_rank = bisect_right(margins, margin)
        tol = 0.01 * n_rows + 1
        assert (
            n_rows == len(margins)
            and min_rank <= max_rank
            and min_rank - tol <= q * n_rows <= max_rank + tol
        )


def test_heavy_hitter_estimates_are_within_error_bounds(tables):
    counts = Counter(
        word
        for docs in group_tokens_by_day(tables).values()
        for doc in docs
        for word in doc
    )
    total = counts.total()
    report = collect_sorted_rows(live.approx_top_words(tables.spark, tables.data_dir))
    assert {word for word, count in counts.items() if count > 0.001 * total} <= {
        row[0] for row in report
    }
    for word, estimate, n_tokens in report:
        assert (
            n_tokens == total
            and counts[word] >= 0.0005 * total
            and abs(estimate - counts[word]) <= 0.0005 * total
        )


def test_sentiment_flips_of_high_volume_author_are_counted_across_partitions(
    spark, awkward_dir
):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 17}
    ):
        expected = comparing.run_query(
            awkward_dir, sql.load_statement("author_sentiment")
        )
        comparing.assert_same_rows(
            scoring.author_sentiment(spark, awkward_dir), expected
        )


def test_negative_share_increase_exactly_at_threshold_is_a_spike(spark, model):
    def make_hourly_posts(hour, n_negative, n_rows):
        return [
            make_post(1, "bad" if i < n_negative else "good", hours=hour)
            for i in range(n_rows)
        ]

    # In double precision, 0.3 - 0.1 is slightly below the 0.2 threshold.
    posts_df = samples.table(
        spark,
        "posts",
        make_hourly_posts(0, 1, 10)
        + make_hourly_posts(24, 6, 20)
        + make_hourly_posts(25, 19, 19)
        + make_hourly_posts(50, 20, 20),
    )
    assert collect_sorted_rows(
        sentiment.negative_spikes(posts_df, model),
        "hour_start",
        "baseline_share",
        "is_spike",
    ) == [
        (timestamp_at(hours=0), None, False),
        (timestamp_at(hours=24), 0.1, True),
        (timestamp_at(hours=25), 0.3, False),
        (timestamp_at(hours=50), None, False),
    ]
