"""Streaming job tests that feed input one file at a time, with restarts and simulated crashes between batches."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moodstream.models import learners
from moodstream.models.catalog import ModelCatalog
from moodstream.models.classifier import TextClassifier
from moodstream.models.featurisers import FEATURISERS, TextFeaturiser
from moodstream.models.vocabulary import VocabularyRule
from moodstream.plans import live
from moodstream.session import settings
from moodstream.sources import feeds
from moodstream.sources.tables import SCHEMAS, Tables
from moodstream.streaming import (
    compaction,
    hourly,
    intake,
    labels,
    monitor,
    rankings,
    runtime,
    scoring,
    verdicts,
)
from tests import samples
from tests.samples import timestamp_at, make_post, collect_sorted_rows


class StreamingJobHarness:
    """Run a streaming job with one input directory per source. Each ``deliver`` call runs the job on one batch."""

    def __init__(self, spark, base_dir: Path, start, *tables: str):
        self.spark = spark
        self._start = start
        self._tables = tables or ("posts",)
        self._folder, self._n_deliveries = base_dir, 0
        self.output = str(base_dir / "output")
        for name in self._tables:
            (base_dir / name).mkdir()

    def deliver(self, *batches: list[tuple]) -> list[StreamingQuery]:
        self._n_deliveries += 1
        for name, rows in zip(self._tables, batches, strict=True):
            samples.write_parquet(
                self._folder / name / f"{self._n_deliveries}.parquet", name, rows
            )
        return self._run()

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between the output write and the checkpoint commit."""
        for commits_dir in Path(self.output).glob("**/checkpoint/commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commits_dir.iterdir()
                if entry.name.isdigit()
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
        assert any(query.recentProgress for query in self._run())

    def _run(self) -> list[StreamingQuery]:
        streams = [
            feeds.read_parquet_stream(
                self.spark, str(self._folder / name), SCHEMAS[name]
            )
            for name in self._tables
        ]
        started = self._start(
            *streams, output=self.output, trigger=runtime.AVAILABLE_NOW_TRIGGER
        )
        queries = started if isinstance(started, list) else [started]
        runtime.await_all(queries)
        return queries


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def job(spark, tmp_path):
    return partial(StreamingJobHarness, spark, tmp_path)


def count_state_rows(query: StreamingQuery) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_monitor_resumes_from_checkpoint_and_scores_each_post(spark, job, model_path):
    harness = job(
        partial(
            monitor.start_monitor,
            model_path=model_path,
            snapshot_trigger=runtime.AVAILABLE_NOW_TRIGGER,
        )
    )
    harness.deliver(
        [
            make_post(1, "good good film"),
            make_post(2, "bad film"),
            make_post(3, "this is the"),
        ]
    )
    assert collect_sorted_rows(spark.table("top_words"), "rank", "word") == [
        (1, "film"),
        (2, "good"),
        (3, "bad"),
    ]
    harness.deliver([make_post(4, "bad bad plot")])
    harness.repeat_last_batch()
    harness.deliver([make_post(5, "good good")])

    scored_df = scoring.read_sentiment_feed(spark, f"{harness.output}/scored")
    assert collect_sorted_rows(scored_df, "post_id", "predicted") == [
        (1, 1.0),
        (2, 0.0),
        (4, 0.0),
        (5, 1.0),
    ]
    assert scored_df.select("scored_at").distinct().count() == 3
    [snapshot] = Path(harness.output, "top_words", "snapshot").glob("*.csv")
    assert snapshot.read_text().split() == ["good,4", "bad,3", "film,2", "plot,1"]


def test_sentiment_feed_preserves_edge_case_texts(spark, job, model_path):
    texts = [
        f"{text} good {text}"
        for text in samples.EDGE_CASE_TEXTS + samples.generate_fuzzed_texts(300)
    ]
    harness = job(partial(scoring.start_sentiment_feed, model_path=model_path))
    harness.deliver(
        [make_post(post_id, f"film {text}") for post_id, text in enumerate(texts)]
        + [make_post(-1, " good\r\n")]
    )
    expected = [
        (-1, " good\r\n"),
        *((post_id, f"film {text}") for post_id, text in enumerate(texts)),
    ]
    assert (
        collect_sorted_rows(
            scoring.read_sentiment_feed(spark, harness.output), "post_id", "value"
        )
        == expected
    )


def test_top_words_retains_counts_outside_top_k(spark, job, cleaner):
    harness = job(
        partial(rankings.start_top_words, cleaner=cleaner, table_name="best_word", k=1)
    )
    harness.deliver([make_post(1, "good good good bad bad")])
    harness.deliver([make_post(2, "bad bad")])
    assert collect_sorted_rows(rankings.read_snapshot(spark, harness.output)) == [
        ("bad", 4)
    ]
    with pytest.raises(ValueError, match="holds the top 1 words"):
        rankings.LiveRanking(spark, harness.output, "best_word", k=2)


def test_failed_snapshot_write_preserves_previous_snapshot(
    spark, job, cleaner, full_disk
):
    harness = job(
        partial(rankings.start_top_words, cleaner=cleaner, table_name="best_word", k=1)
    )
    harness.deliver([make_post(1, "good")])
    with full_disk(b"bad,2"), pytest.raises(StreamingQueryException, match="No space"):
        harness.deliver([make_post(2, "bad bad")])
    assert collect_sorted_rows(rankings.read_snapshot(spark, harness.output)) == [
        ("good", 1)
    ]
    harness.deliver([])
    assert collect_sorted_rows(rankings.read_snapshot(spark, harness.output)) == [
        ("bad", 2)
    ]


@pytest.mark.parametrize("name", FEATURISERS)
def test_sentiment_feed_supports_every_featuriser(spark, job, cleaner, tmp_path, name):
    corpus = learners.filter_valid_classes(
        samples.table(spark, "labelled_posts", samples.make_separable_corpus(60))
    )
    featuriser = TextFeaturiser.fit(name, corpus, cleaner)
    train_df = featuriser.vectorize(corpus, "text").select(
        learners.to_label_column(col("class")), "features"
    )
    forest = learners.random_forest(n_trees=5).setFeatureSubsetStrategy("all")
    TextClassifier(featuriser, forest.fit(train_df)).save(spark, str(tmp_path / "pair"))

    harness = job(
        partial(scoring.start_sentiment_feed, model_path=str(tmp_path / "pair"))
    )
    harness.deliver(
        [
            make_post(1, "good film, good"),
            make_post(2, "bad plot bad"),
            make_post(3, "the"),
            make_post(4, None),
        ]
    )
    harness.repeat_last_batch()
    scored = collect_sorted_rows(
        scoring.read_sentiment_feed(spark, harness.output),
        "post_id",
        "value",
        "predicted",
    )
    assert scored == [(1, "good film, good", 1.0), (2, "bad plot bad", 0.0)]


def test_compaction_copies_rows_exactly_once_without_modifying_source(
    spark, job, model_path, tmp_path
):
    harness = job(partial(scoring.start_sentiment_feed, model_path=model_path))
    table_path = tmp_path / "table"
    harness.deliver([make_post(1, ' "good",\n film '), make_post(2, "bad", days=1)])
    harness.deliver([make_post(3, "bad")] * 2)
    compaction.compact(spark, harness.output, str(table_path))
    assert len(list(table_path.rglob("*.parquet"))) == 2

    harness.deliver([make_post(4, "good")])
    Path(harness.output, "rows", "part-of-an-unfinished-batch.csv").write_text(
        ",5,good,1.0,\n"
    )
    source_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(harness.output).rglob("*")
    }
    for _ in range(2):
        compaction.compact(spark, harness.output, str(table_path))
    assert source_mtimes == {
        path: path.stat().st_mtime_ns for path in Path(harness.output).rglob("*")
    }
    assert collect_sorted_rows(
        compaction.read_compacted(spark, str(table_path)), "post_id", "day", "value"
    ) == [
        (1, timestamp_at().date(), ' "good",\n film '),
        (2, timestamp_at(days=1).date(), "bad"),
        *[(3, timestamp_at().date(), "bad")] * 2,
        (4, timestamp_at().date(), "good"),
    ]


def test_repeated_compaction_merges_small_files_from_previous_runs(
    spark, job, model_path, tmp_path, monkeypatch
):
    harness = job(partial(scoring.start_sentiment_feed, model_path=model_path))
    table_path = str(tmp_path / "table")

    def compact_and_count_files(post_id):
        harness.deliver([make_post(post_id, "good")])
        compaction.compact(spark, harness.output, table_path)
        return len(compaction.read_compacted(spark, table_path).inputFiles())

    assert [compact_and_count_files(post_id) for post_id in range(4)] == [1, 1, 2, 1]
    monkeypatch.setattr(compaction, "SETTLED_BYTES", 1)
    assert [compact_and_count_files(post_id) for post_id in (4, 5)] == [2, 3]
    assert collect_sorted_rows(
        compaction.read_compacted(spark, table_path), "post_id"
    ) == [(post_id,) for post_id in range(6)]


def test_await_all_stops_remaining_queries_on_failure(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "lines.txt").write_text("good\n")
    lines = feeds.read_text_stream(spark, str(tmp_path / "feed"))
    healthy_query = intake.start_line_ingestion(lines, str(tmp_path / "sound"))
    failing_query = intake.start_line_ingestion(
        lines.filter(col("value").cast("int") > 0), str(tmp_path / "failing")
    )
    with pytest.raises(StreamingQueryException):
        runtime.await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_running_monitor_ingests_new_lines_exactly_once(spark, model_path, tmp_path):
    """Use a file source instead of a socket so the test does not need a server."""
    (tmp_path / "feed").mkdir()
    lines = feeds.read_text_stream(spark, str(tmp_path / "feed"))
    output = str(tmp_path / "output")
    queries = monitor.start_landed_monitor(
        lines, model_path, output, "landed_words", runtime.DEFAULT_TRIGGER
    )
    try:
        for index, content in enumerate([b"good film\r\n\nbad\rthe\n", b"good film\n"]):
            (tmp_path / "draft").write_bytes(content)
            (tmp_path / "draft").rename(tmp_path / "feed" / f"{index}.txt")
            for query in queries:
                query.processAllAvailable()
        assert collect_sorted_rows(
            spark.sql("SELECT word, count FROM landed_words")
        ) == [("bad", 1), ("film", 2), ("good", 2)]
    finally:
        for query in queries:
            query.stop()
    scored_df = monitor.read_monitor(spark, output).filter(col("section") == "scored")
    assert collect_sorted_rows(scored_df, "value", "predicted") == [
        ("bad", 0.0),
        ("good film", 1.0),
        ("good film", 1.0),
    ]


def test_socket_source_returns_stream_of_lines(spark):
    lines = feeds.read_socket_stream(spark, "feed.example", 9999)
    assert lines.isStreaming and lines.dtypes == [("value", "string")]


def test_batch_timestamps_are_monotonic_and_preserve_rows(spark, awkward_dir):
    start_time = datetime.now(timezone.utc).replace(microsecond=0)
    timestamped_df = live.stamp_batch_time(spark, awkward_dir)
    key_cols = ("post_id", "received_at")
    assert collect_sorted_rows(timestamped_df, *key_cols) == collect_sorted_rows(
        Tables(spark, awkward_dir).read("posts"), *key_cols
    )
    batch_ids, batch_times = zip(
        *collect_sorted_rows(timestamped_df.select("batch_id", "batch_time").distinct())
    )
    assert batch_ids == (0, 1) and start_time <= batch_times[0] <= batch_times[
        1
    ] <= datetime.now(timezone.utc)


def test_latest_scores_upsert_ignores_stale_records(spark, job, model):
    harness = job(partial(scoring.start_latest_scores, model=model))
    harness.deliver(
        [
            make_post(1, "good", hours=2),
            make_post(2, "good", hours=1),
            make_post(3, "bad"),
        ]
    )
    harness.deliver(
        [
            make_post(1, "bad", hours=1),
            make_post(2, "the", hours=2),
            make_post(4, "film"),
        ]
    )
    harness.repeat_last_batch()
    latest = collect_sorted_rows(
        scoring.read_latest_scores(spark, harness.output),
        "post_id",
        "value",
        "predicted",
    )
    assert latest == [
        (1, "good", 1.0),
        (2, "the", None),
        (3, "bad", 0.0),
        (4, "film", 1.0),
    ]


def test_model_swap_applies_new_model_from_its_publish_time(spark, job, cleaner):
    published_models = [(1, timestamp_at(hours=1), 0.0)]
    terms_df = samples.table(spark, "model_terms", [(1, "good", 1.0)])

    def open_catalog():
        return ModelCatalog(
            samples.table(spark, "saved_models", published_models), terms_df, cleaner
        )

    harness = job(partial(scoring.start_model_swap, open_catalog=open_catalog))
    harness.deliver([make_post(1, "good"), make_post(2, "good", hours=1)])
    published_models.append((2, timestamp_at(hours=3), -1.0))
    harness.deliver([make_post(3, "good", hours=2), make_post(4, "good", hours=3)])
    harness.repeat_last_batch()
    scored = collect_sorted_rows(
        scoring.read_model_swap(spark, harness.output),
        "post_id",
        "model_id",
        "predicted",
    )
    assert scored == [(1, None, None), (2, 1, 1.0), (3, 1, 1.0), (4, 2, 0.0)]


def test_hourly_sentiment_deduplicates_posts_and_quarantines_late_rows(
    spark, job, model
):
    harness = job(partial(hourly.start_hourly_sentiment, model=model))
    harness.deliver(
        [
            (1, 1, timestamp_at(hours=1), timestamp_at(), "good"),
            make_post(2, "the"),
            (3, 1, timestamp_at(hours=3), timestamp_at(hours=2), "bad"),
        ]
    )
    late_rows = [
        (4, 1, timestamp_at(), timestamp_at(hours=2), "good"),
        (5, 1, None, timestamp_at(hours=2), "good"),
    ]
    harness.deliver(
        [
            (1, 1, timestamp_at(hours=1), timestamp_at(hours=2), "bad"),
            make_post(6, "bad", hours=2),
            *late_rows,
        ]
    )
    harness.repeat_last_batch()
    counts = collect_sorted_rows(hourly.read_hourly_sentiment(spark, harness.output))
    assert counts == [
        (timestamp_at(hours=1), 1, 0),
        (timestamp_at(hours=2), 0, 1),
        (timestamp_at(hours=3), 0, 1),
    ]
    assert (
        collect_sorted_rows(hourly.read_quarantined(spark, harness.output)) == late_rows
    )


def test_closed_windows_remain_in_output_after_state_eviction(spark, job, cleaner):
    harness = job(partial(rankings.start_sliding_top_words, cleaner=cleaner, k=1))
    harness.deliver([make_post(1, "good good bad", hours=6)])
    harness.deliver([make_post(2, "bad bad", hours=5), make_post(3, "film", days=5)])
    harness.repeat_last_batch()
    [query] = harness.deliver([make_post(4, "film", days=5)])
    ranked = collect_sorted_rows(
        rankings.read_sliding_top_words(spark, harness.output),
        "window_start",
        "word",
        "count",
    )
    assert ranked == [
        (timestamp_at(hours=-18), "bad", 2),
        *((timestamp_at(hours=start), "bad", 3) for start in (-12, -6, 0)),
        (timestamp_at(hours=6), "good", 2),
        *(
            (timestamp_at(days=5, hours=start), "film", 2)
            for start in (-18, -12, -6, 0)
        ),
    ]
    assert count_state_rows(query) == 4


def test_stream_join_matches_posts_and_predictions_in_either_arrival_order(spark, job):
    harness = job(verdicts.start_joining, "posts", "prediction_log")
    harness.deliver(
        [make_post(1, "one", minutes=55), make_post(2, "two", minutes=55)],
        [(3, timestamp_at(minutes=70), 0.0)],
    )
    harness.deliver(
        [make_post(3, "three", minutes=60)] * 2,
        [(1, timestamp_at(minutes=65), None), (2, timestamp_at(minutes=66), 1.0)],
    )
    harness.repeat_last_batch()
    joined = collect_sorted_rows(
        verdicts.read_joined(spark, harness.output), "post_id", "value", "predicted"
    )
    assert joined == [(1, "one", None), (3, "three", 0.0), (3, "three", 0.0)]

    [query] = harness.deliver(
        [make_post(4, "four", days=2)], [(5, timestamp_at(days=2, minutes=30), 1.0)]
    )
    state_rows_before = count_state_rows(query)
    [query] = harness.deliver([], [])
    assert count_state_rows(query) < state_rows_before / 2


def test_stream_join_state_stores_duplicates_as_counts(spark, job):
    harness = job(verdicts.start_joining, "posts", "prediction_log")
    [query] = harness.deliver(
        [make_post(1, "advert", minutes=20)] * 5000,
        [(1, timestamp_at(minutes=21), 1.0)] * 3,
    )
    assert (
        verdicts.read_joined(spark, harness.output).count() == 15_000
        and count_state_rows(query) == 2
    )


def test_unscored_posts_are_reported_after_both_streams_advance_in_same_run(spark, job):
    harness = job(verdicts.start_unscored_report, "posts", "prediction_log")
    posts = [make_post(post_id, None, minutes=7) for post_id in (1, 2, 3, 3, 4, 5)]
    harness.deliver(
        [*posts, make_post(None, None, days=1)],
        [(1, timestamp_at(minutes=7), 1.0), (2, timestamp_at(minutes=8), None)],
    )
    assert verdicts.read_unscored(spark, harness.output).isEmpty()

    boundary_predictions = [
        (4, timestamp_at(minutes=17), 0.0),
        (5, timestamp_at(minutes=17, microseconds=1), 0.0),
        (5, timestamp_at(minutes=6), 0.0),
    ]
    harness.deliver([], [*boundary_predictions, (None, timestamp_at(days=1), None)])
    assert verdicts.read_unscored(spark, harness.output).isEmpty()
    harness.deliver(
        [make_post(None, None, days=1)], [(None, timestamp_at(days=1), None)]
    )
    harness.repeat_last_batch()
    unscored = collect_sorted_rows(
        verdicts.read_unscored(spark, harness.output), "post_id", "reason"
    )
    assert unscored == [(2, "failed"), (3, "missing"), (3, "missing"), (5, "missing")]


def test_mark_complete_flushes_pending_unscored_posts(spark, job):
    harness = job(verdicts.start_unscored_report, "posts", "prediction_log")
    harness.deliver(
        [make_post(1, None), make_post(2, None, minutes=9)],
        [(1, timestamp_at(minutes=1), 1.0)],
    )
    assert verdicts.read_unscored(spark, harness.output).isEmpty()
    verdicts.mark_complete(spark, harness.output, timestamp_at(minutes=9))
    harness.deliver([], [])
    assert collect_sorted_rows(
        verdicts.read_unscored(spark, harness.output), "post_id", "reason"
    ) == [(2, "missing")]


def test_unscored_report_buffers_pending_posts_in_few_state_rows(spark, job):
    harness = job(verdicts.start_unscored_report, "posts", "prediction_log")
    posts = [
        make_post(post_id, None, minutes=1, microseconds=post_id)
        for post_id in range(2000)
    ]
    [query] = harness.deliver(
        posts + posts[:1] * 500,
        [(post_id, timestamp_at(minutes=2), 1.0) for post_id in range(2, 2000)],
    )
    assert count_state_rows(query) == 3
    harness.deliver(posts[:1], [(1, timestamp_at(minutes=11), None)])
    harness.deliver(posts[:1], [])
    verdicts.mark_complete(spark, harness.output, timestamp_at(minutes=2))
    harness.deliver([], [])
    unscored = collect_sorted_rows(
        verdicts.read_unscored(spark, harness.output), "post_id", "reason"
    )
    assert unscored == [(0, "missing")] * 503 + [(1, "failed")]


def test_audit_scores_are_cumulative_across_batches(spark, job):
    harness = job(labels.start_audit_scores, "audit_sheet")
    harness.deliver([(1, None, 1.0, None)])
    assert collect_sorted_rows(labels.read_audit_scores(spark, harness.output)) == [
        (0, None, None)
    ]
    harness.deliver([(1, None, 1.0, 1.0)] * 3 + [(2, None, 0.0, 1.0)])
    harness.repeat_last_batch()
    harness.deliver([(3, None, 0.0, 0.0)])
    assert collect_sorted_rows(
        labels.read_audit_scores(spark, harness.output), "n_used", "accuracy"
    ) == [(5, 0.8)]


def test_new_vocabulary_term_includes_counts_from_previous_batches(spark, job, cleaner):
    rule = VocabularyRule(max_terms=1, min_rows=2)
    harness = job(
        partial(labels.start_naive_bayes_updates, cleaner=cleaner, rule=rule),
        "labelled_posts",
    )
    harness.deliver(
        [(1, 1.0, "good"), (2, 1.0, "good"), (3, 0.0, "bad bad bad"), (4, 2.0, "bad")]
    )
    assert labels.load_naive_bayes(spark, harness.output).occurrences == {
        "good": [0, 2]
    }
    harness.deliver([(5, 1.0, "bad"), (6, 0.0, None)])
    harness.repeat_last_batch()
    fitted_model = labels.load_naive_bayes(spark, harness.output)
    assert (
        fitted_model.occurrences,
        fitted_model.class_rows,
        fitted_model.cleaner,
    ) == ({"bad": [3, 1]}, {0: 2, 1: 3}, cleaner)


def test_heavy_hitters_are_tracked_in_single_state_row(spark, job, cleaner):
    rare_words = [
        f"{a}{b}{c}x" for a in "abcdefghij" for b in "abcdefghij" for c in "abcdefghij"
    ]
    harness = job(partial(rankings.start_heavy_words, cleaner=cleaner, min_share=0.1))
    harness.deliver([make_post(1, " ".join(rare_words)), make_post(2, "good " * 200)])
    [query] = harness.deliver(
        [make_post(3, "good " * 300), make_post(4, " ".join(rare_words))]
    )
    harness.repeat_last_batch()
    [(word, estimate, n_tokens)] = collect_sorted_rows(
        rankings.read_heavy_hitters(spark, harness.output)
    )
    assert (word, n_tokens, count_state_rows(query)) == ("good", 2500, 1) and abs(
        estimate - 500
    ) <= 125
