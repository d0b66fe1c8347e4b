"""Replay the stored tables through the streaming jobs in chunks, restarting the job between chunks."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from moodstream.execution import create_local_df
from moodstream.jobs import publishing
from moodstream.models.calibration import CalibratedModel
from moodstream.models.learners import LEARNERS
from moodstream.session import create_scratch_dir
from moodstream.sources.tables import Tables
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
from moodstream.streaming.replay import Replay

UNKNOWN_TOP_WORDS_SQL = """
    SELECT word, count, rank FROM IDENTIFIER(:ranking) AS live
    WHERE NOT EXISTS (SELECT 1 FROM {known} AS known WHERE known.term = live.word)
"""


def live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live monitor and return both outputs: per-post predictions and the running top ten words."""
    tables = Tables(spark, data_dir)
    job = partial(
        monitor.start_monitor,
        model_path=_save_current_model(tables),
        table_name="live_monitor_top_words",
        snapshot_trigger=runtime.AVAILABLE_NOW_TRIGGER,
    )
    return monitor.read_monitor(spark, _replay_posts(tables).run(job))


def live_sentiment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming post's timestamp, raw text and prediction to a CSV sink and read it back."""
    tables = Tables(spark, data_dir)
    job = partial(scoring.start_sentiment_feed, model_path=_save_current_model(tables))
    return scoring.read_sentiment_feed(
        spark, _replay_posts(tables, n_instalments=3).run(job)
    )


def compact_scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the CSV output into a date-partitioned table mid-stream, at the end, and again with no new data."""
    tables = Tables(spark, data_dir)
    job = partial(scoring.start_sentiment_feed, model_path=_save_current_model(tables))
    replay = _replay_posts(tables, n_instalments=4)
    table_path = create_scratch_dir(spark, "compacted")
    for chunk_index in replay.instalments():
        replay.catch_up(job)
        if chunk_index == 1:
            compaction.compact(spark, replay.output, table_path)
    for _ in range(2):
        compaction.compact(spark, replay.output, table_path)
    return compaction.read_compacted(spark, table_path)


def live_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of the ten most frequent words since the start of the feed."""
    tables = Tables(spark, data_dir)
    job = partial(
        rankings.start_top_words, cleaner=tables.cleaner(), table_name="live_top_words"
    )
    return rankings.read_snapshot(
        spark, _replay_posts(tables, n_instalments=3).run(job)
    )


def query_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the running stream's top 1000 words for those missing from the current model's vocabulary."""
    tables = Tables(spark, data_dir)
    model = tables.current_model()
    replay = _replay_posts(tables)
    table_name = f"hot_words_{uuid.uuid4().hex}"
    with replay.sized_session():
        query = rankings.start_top_words(
            *replay.feeds(),
            model.cleaner,
            replay.output,
            table_name,
            k=1000,
            trigger=runtime.DEFAULT_TRIGGER,
        )
        try:
            for _ in replay.instalments():
                query.processAllAvailable()
            unknown_words = spark.sql(
                UNKNOWN_TOP_WORDS_SQL,
                args={"ranking": table_name},
                known=model.terms(spark),
            )
            return create_local_df(spark, unknown_words.collect(), unknown_words.schema)
        finally:
            query.stop()
            spark.catalog.dropTempView(table_name)


def stream_sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per 24-hour window, sliding every six hours."""
    tables = Tables(spark, data_dir)
    job = partial(rankings.start_sliding_top_words, cleaner=tables.cleaner())
    return rankings.read_sliding_top_words(spark, _replay_posts(tables).run(job))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy hitters (words above 0.1% of all tokens) in bounded memory."""
    tables = Tables(spark, data_dir)
    job = partial(rankings.start_heavy_words, cleaner=tables.cleaner())
    return rankings.read_heavy_hitters(spark, _replay_posts(tables).run(job))


def stamp_batch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the micro-batch and processing time at which each delivery was ingested."""
    posts = Tables(spark, data_dir).read("posts").select("post_id", "received_at")
    return intake.read_batch_timestamps(
        spark, Replay((posts, "received_at")).run(intake.start_stamping)
    )


def train_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model, then score the feed in a streaming job given only the model path."""
    tables = Tables(spark, data_dir)
    model_path = f"{create_scratch_dir(spark, 'trained')}/model"
    publishing.train_and_publish(tables.corpus(), tables.cleaner(), model_path)
    return scoring.read_served_predictions(
        spark,
        _replay_posts(tables).run(
            partial(scoring.start_serving, model_path=model_path)
        ),
    )


def calibrate_live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the current model on manual labels and return each delivery's positive-class probability."""
    tables = Tables(spark, data_dir)
    model_path = f"{create_scratch_dir(spark, 'calibrated')}/model"
    CalibratedModel.fit(tables.current_model(), tables.audit_sheet()).save(
        spark, model_path
    )
    job = partial(scoring.start_serving_probabilities, model_path=model_path)
    return scoring.read_probabilities(spark, _replay_posts(tables).run(job))


def serve_compared_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with all twelve featuriser/learner pairs in a streaming job given only their paths."""
    tables = Tables(spark, data_dir)
    paths = publishing.publish_candidate_models(
        tables.corpus(), tables.cleaner(), create_scratch_dir(spark, "pairs")
    )
    output = _replay_posts(tables).run(
        partial(scoring.start_serving_pairs, model_paths=paths)
    )
    return scoring.read_served_pairs(spark, output, LEARNERS)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery with the model version that was active when it arrived."""
    tables = Tables(spark, data_dir)
    job = partial(scoring.start_model_swap, open_catalog=tables.catalog)
    return scoring.read_model_swap(spark, _replay_posts(tables).run(job))


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest text and prediction per post from a feed that contains redeliveries and edits."""
    tables = Tables(spark, data_dir)
    job = partial(scoring.start_latest_scores, model=tables.current_model())
    return scoring.read_latest_scores(spark, _replay_posts(tables).run(job))


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative posts per hour of posting time, deduplicating redeliveries."""
    tables = Tables(spark, data_dir)
    job = partial(hourly.start_hourly_sentiment, model=tables.current_model())
    return hourly.read_hourly_sentiment(
        spark, Replay((tables.read("posts"), "received_at")).run(job)
    )


def stream_join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery to every prediction the external scorer made for it within ten minutes."""
    tables = Tables(spark, data_dir)
    replay = Replay(
        (_read_deliveries(tables), "received_at"),
        (tables.read("prediction_log"), "scored_at"),
    )
    return verdicts.read_joined(spark, replay.run(verdicts.start_joining))


def stream_unscored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with no valid prediction within ten minutes, including those at the end of the feed."""
    tables = Tables(spark, data_dir)
    posts = tables.read("posts").select("post_id", "received_at")
    replay = Replay(
        (posts, "received_at"), (tables.read("prediction_log"), "scored_at")
    )
    replay.run(verdicts.start_unscored_report)
    max_epoch_seconds = posts.agg(F.max(unix_seconds("received_at"))).first()[0] or 0
    verdicts.mark_complete(
        spark,
        replay.output,
        datetime.fromtimestamp(max_epoch_seconds + 1, timezone.utc),
    )
    replay.catch_up(verdicts.start_unscored_report)
    return verdicts.read_unscored(spark, replay.output)


def stream_audit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative audit metrics after all manual labels have been processed."""
    sheet = (
        Tables(spark, data_dir).read("audit_sheet").select("post_id", "pred", "hand")
    )
    return labels.read_audit_scores(
        spark,
        Replay((sheet, "post_id"), n_instalments=3).run(labels.start_audit_scores),
    )


def stream_naive_bayes_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes model incrementally on micro-batches of labelled posts."""
    tables = Tables(spark, data_dir)
    job = partial(labels.start_naive_bayes_updates, cleaner=tables.cleaner())
    return labels.read_naive_bayes(
        spark, Replay((tables.read("labelled_posts"), "id"), n_instalments=3).run(job)
    )


def _read_deliveries(tables: Tables) -> DataFrame:
    return tables.read("posts").select("post_id", "received_at", "value")


def _replay_posts(tables: Tables, n_instalments: int = 2) -> Replay:
    return Replay(
        (_read_deliveries(tables), "received_at"), n_instalments=n_instalments
    )


def _save_current_model(tables: Tables) -> str:
    path = f"{create_scratch_dir(tables.spark, 'current')}/model"
    tables.current_model().save(tables.spark, path)
    return path
