"""Streaming application that scores each post's sentiment and tracks the top words from a single feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from moodstream.models.classifier import load_model
from moodstream.sources import feeds
from moodstream.sources.folders import Folder
from moodstream.streaming import intake, rankings, runtime, scoring
from moodstream.streaming.runtime import DEFAULT_TRIGGER, Trigger


def start_monitor(
    posts: DataFrame,
    model_path: str,
    output: str,
    table_name: str = "top_words",
    trigger: Trigger = DEFAULT_TRIGGER,
    snapshot_trigger: Trigger = runtime.processing_time_trigger(
        rankings.SNAPSHOT_SECONDS
    ),
) -> list[StreamingQuery]:
    """Start concurrent queries that write scores to ``output/scored`` and rankings to ``output/top_words``.

    Each has its own checkpoint and resumes independently. Pass the queries to ``runtime.await_all``, which
    stops both if either fails.
    """
    cleaner = load_model(posts.sparkSession, model_path).cleaner
    scoring_query = scoring.start_sentiment_feed(
        posts, model_path, f"{output}/scored", trigger
    )
    with runtime.stopped_on_error(scoring_query):
        ranking_query = rankings.start_top_words(
            posts, cleaner, f"{output}/top_words", table_name, trigger=snapshot_trigger
        )
    return [scoring_query, ranking_query]


def start_landed_monitor(
    lines: DataFrame,
    model_path: str,
    output: str,
    table_name: str = "top_words",
    snapshot_trigger: Trigger = runtime.processing_time_trigger(
        rankings.SNAPSHOT_SECONDS
    ),
) -> list[StreamingQuery]:
    """Start the monitor on a non-replayable source, such as ``feeds.read_socket_stream``.

    The source is ingested once into ``output/landed``. If the two queries read it directly, each would
    open its own connection and see different lines.
    """
    spark = lines.sparkSession
    landing_dir = f"{output}/landed"
    Folder(spark, landing_dir).create()
    landing_query = intake.start_landing(
        lines, landing_dir, f"{output}/connections/{uuid.uuid4().hex}"
    )
    with runtime.stopped_on_error(landing_query):
        posts = feeds.read_text_stream(spark, landing_dir)
        return [
            landing_query,
            *start_monitor(
                posts, model_path, output, table_name, snapshot_trigger=snapshot_trigger
            ),
        ]


def read_monitor(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of both stored outputs, with a ``section`` column set to ``scored`` or ``top``."""
    scored_df = scoring.read_sentiment_feed(spark, f"{output}/scored").drop("scored_at")
    top_words = rankings.read_snapshot(spark, f"{output}/top_words")
    return scored_df.select(lit("scored").alias("section"), "*").unionByName(
        top_words.select(lit("top").alias("section"), "*"), allowMissingColumns=True
    )
