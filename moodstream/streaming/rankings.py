"""Streaming word frequency rankings: all-time, per sliding window, or approximate in fixed memory.

Counts never decrease, so the only candidates for the new top ``k`` are the previous top ``k`` and the
words updated in the batch. The exact rankings therefore never need to scan the full state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, inline, lit, window
from pyspark.sql.streaming import StreamingQuery

from moodstream.execution import create_local_df
from moodstream.functions.tokens import Cleaner
from moodstream.operators.ranking import top_k_per_group
from moodstream.operators.words import (
    TOP_WORDS,
    most_frequent_first,
    word_counts,
    explode_words,
)
from moodstream.sources import csv_files
from moodstream.sources.folders import Folder
from moodstream.sources.versioned import CommitLog, VersionedTable
from moodstream.streaming import runtime
from moodstream.streaming.runtime import DEFAULT_TRIGGER, Trigger

SNAPSHOT_SECONDS = 70
MAX_RANKED_WORDS = 100_000


class LiveRanking:
    """Publishes the all-time top ``k`` words as a temporary view and a single-file CSV snapshot."""

    def __init__(self, spark: SparkSession, output: str, table_name: str, k: int):
        if not 0 < k <= MAX_RANKED_WORDS:
            raise ValueError(
                f"A live ranking holds from 1 to {MAX_RANKED_WORDS:,} words, not {k:,}."
            )
        self._spark = spark
        self._output = output
        self._table_name = table_name
        self._k = k
        self._log = CommitLog(spark, f"{output}/ranking")
        self._latest = self._log.latest()
        if self._latest and self._latest["k"] != k:
            raise ValueError(
                f"{output} holds the top {self._latest['k']} words; use a new folder for the top {k}."
            )
        self._publish_table()

    def update(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Merge a batch's updated word totals into the ranking. The merge is idempotent."""
        counts = dict(self._ranking())
        for word, count in updated_counts.orderBy(*most_frequent_first()).take(self._k):
            counts[word] = max(count, counts.get(word, 0))
        ranking = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[
            : self._k
        ]
        self._latest = self._log.commit(
            {"k": self._k, "batch_id": batch_id, "ranking": ranking}, after=self._latest
        )
        self._publish_table()
        csv_text = "".join(f"{word},{count}\n" for word, count in ranking)
        Folder(self._spark, f"{self._output}/snapshot").replace(
            "top_words.csv", csv_text.encode()
        )

    def _ranking(self) -> list:
        return self._latest["ranking"] if self._latest else []

    def _publish_table(self) -> None:
        rows = [
            (word, count, rank)
            for rank, (word, count) in enumerate(self._ranking(), start=1)
        ]
        create_local_df(
            self._spark, rows, "word string, count bigint, rank int"
        ).createOrReplaceTempView(self._table_name)


def start_top_words(
    posts: DataFrame,
    cleaner: Cleaner,
    output: str,
    table_name: str = "top_words",
    k: int = TOP_WORDS,
    trigger: Trigger = runtime.processing_time_trigger(SNAPSHOT_SECONDS),
) -> StreamingQuery:
    """Maintain cumulative word counts and publish the top ``k`` after each batch.

    The view ``table_name`` (``word``, ``count``, ``rank``) can be queried as soon as the job starts. The
    snapshot in ``output/snapshot`` has no header, is sorted by rank and is replaced atomically.
    """
    ranking = LiveRanking(posts.sparkSession, output, table_name, k)
    writer = (
        word_counts(posts, cleaner)
        .writeStream.outputMode("update")
        .foreachBatch(ranking.update)
    )
    return runtime.start(posts.sparkSession, writer, output, trigger)


def read_snapshot(spark: SparkSession, output: str) -> DataFrame:
    return csv_files.read_csv(
        spark, f"{output}/snapshot", "word string, count bigint", header=False
    )


def start_sliding_top_words(
    posts: DataFrame,
    cleaner: Cleaner,
    output: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    max_disorder: str = "3 hours",
    k: int = TOP_WORDS,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain the top ``k`` words per sliding window over ``received_at``, including open windows.

    ``max_disorder`` is the watermark delay: a window's state is evicted once the stream is that far past
    its end. The default tolerates rows arriving up to an hour early or late.
    """
    table = _window_rankings_table(posts.sparkSession, output, k)
    words = explode_words(
        posts.withWatermark("received_at", max_disorder), cleaner, "received_at"
    )
    counts = words.groupBy(window("received_at", length, slide), "word").count()
    window_counts = counts.select(
        col("window.start").alias("window_start"), "word", "count"
    )

    def upsert_rankings(batch_df: DataFrame, metadata: dict) -> None:
        table.upsert(_rank_windows(batch_df, k), {**metadata, "k": k})

    writer = window_counts.writeStream.outputMode("update").foreachBatch(
        runtime.make_idempotent_handler(table.note, upsert_rankings)
    )
    return runtime.start(posts.sparkSession, writer, output, trigger)


def read_sliding_top_words(spark: SparkSession, output: str) -> DataFrame:
    k = _window_rankings_table(spark, output, TOP_WORDS).note().get("k", TOP_WORDS)
    return _window_rankings_table(spark, output, k).read()


def _window_rankings_table(spark: SparkSession, output: str, k: int) -> VersionedTable:
    return VersionedTable(spark, f"{output}/table", partial(_combine_rankings, k=k))


def _combine_rankings(rankings: DataFrame, k: int) -> DataFrame:
    """Merge partial rankings. Each has at most ``k`` rows per window, so a window fits in one partition."""
    partitioned_df = rankings.repartition("window_start")
    return _rank_windows(
        partitioned_df.groupBy("window_start", "word").agg(
            F.max("count").alias("count")
        ),
        k,
    )


def _rank_windows(counts: DataFrame, k: int) -> DataFrame:
    ranked_df = top_k_per_group(counts, ["window_start"], most_frequent_first(), k)
    return ranked_df.select("window_start", "rank", "word", "count")


def start_heavy_words(
    posts: DataFrame,
    cleaner: Cleaner,
    output: str,
    min_share: float = 0.001,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Track heavy hitters (words above ``min_share`` of all tokens) with a fixed-size frequent-items sketch.

    The sketch has ``10 / min_share`` counters. It never underestimates, and overestimates by at most
    ``0.27 * min_share`` of the token count. Every heavy hitter is reported, and no word below ``min_share / 2`` is.
    """
    table = VersionedTable(posts.sparkSession, f"{output}/table")
    sketch = call_function(
        "approx_top_k", col("word"), lit(int(2 / min_share)), lit(int(10 / min_share))
    )
    totals = explode_words(posts, cleaner).agg(
        sketch.alias("frequent"), F.count("*").alias("n_tokens")
    )

    def publish(batch_df: DataFrame, metadata: dict) -> None:
        words = batch_df.select(
            inline("frequent").alias("word", "estimate"), "n_tokens"
        )
        table.replace(
            words.filter(col("estimate") > min_share * col("n_tokens")), metadata
        )

    writer = totals.writeStream.outputMode("complete").foreachBatch(
        runtime.make_idempotent_handler(table.note, publish)
    )
    return runtime.start(posts.sparkSession, writer, output, trigger)


def read_heavy_hitters(spark: SparkSession, output: str) -> DataFrame:
    return VersionedTable(spark, f"{output}/table").read()
