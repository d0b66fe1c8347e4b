"""Tables derived from the feed and persisted for downstream jobs: cleaned posts, scored posts and word totals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_join, col, count, count_if, lit

from moodstream.execution import collect_bounded
from moodstream.functions.lookups import constant_array
from moodstream.functions.times import day_start, utc_day
from moodstream.functions.tokens import Cleaner
from moodstream.models.catalog import PublishedModel
from moodstream.operators.words import explode_daily_words, filter_rows_with_tokens
from moodstream.sources.versioned import VersionedTable

CLEAN_FEED_SCHEMA = "post_id bigint, day date, clean_tokens string"
ARCHIVE_SCHEMA = "post_id bigint, received_at timestamp, value string, model_id bigint, margin double, predicted double, day date"
MAX_DAYS = 100_000


def write_clean_feed(posts: DataFrame, cleaner: Cleaner, path: str) -> None:
    """Write the comma-separated tokens of each post that has any, overwriting the existing table."""
    tokens = array_join(cleaner.without_stop_words(col("words")), ",")
    cleaned_df = filter_rows_with_tokens(posts, cleaner).select(
        "post_id",
        utc_day(col("received_at")).alias("day"),
        tokens.alias("clean_tokens"),
    )
    cleaned_df.write.mode("overwrite").parquet(path)


def read_clean_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_FEED_SCHEMA).parquet(path)


def archive_scores(
    posts: DataFrame, published_model: PublishedModel, path: str
) -> None:
    """Score ``posts`` and write them to the archive, overwriting only the day partitions they cover.

    Each partition is rebuilt from the posts, never from the archive, so the write is idempotent and a
    failed run can be retried. Rebalancing produces well-sized files and splits skewed days.
    """
    scored_df = published_model.model.score_nonempty(posts).select(
        "post_id",
        "received_at",
        "value",
        lit(published_model.model_id).cast("bigint").alias("model_id"),
        "margin",
        "predicted",
        utc_day(col("received_at")).alias("day"),
    )
    writer = (
        scored_df.hint("rebalance", "day").write.partitionBy("day").mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "DYNAMIC").parquet(path)


def backfill_scores(
    posts: DataFrame, published_model: PublishedModel, path: str
) -> None:
    """Rescore the archive from the model's publication date onwards. Earlier partitions are unchanged."""
    archive_scores(
        posts.filter(
            col("received_at") >= day_start(published_model.published_at.date())
        ),
        published_model,
        path,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archive_summary(archive: DataFrame) -> DataFrame:
    """Count rows and positive predictions per day and model."""
    return archive.groupBy("day", "model_id").agg(
        count("*").alias("n_rows"), count_if(col("predicted") == 1).alias("n_positive")
    )


def collect_days(posts: DataFrame) -> list[date]:
    """Return the distinct UTC dates on which posts were received, in ascending order."""
    days_df = posts.select(utc_day(col("received_at"))).distinct()
    return sorted(row[0] for row in collect_bounded(days_df, MAX_DAYS, "days"))


class WordTotals:
    """All-time ``count``, ``first_day`` and ``last_day`` per word, updated incrementally with whole days.

    The totals and the list of merged days are committed atomically. A failed merge leaves the previous
    totals intact, and merging the same day again is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _sum_totals)

    def merged_days(self) -> set[date]:
        return {date.fromisoformat(day) for day in self._table.note().get("days", [])}

    def merge(
        self, posts: DataFrame, days: Iterable[date], cleaner: Cleaner
    ) -> set[date]:
        """Merge the posts for any ``days`` not yet processed, and return the newly merged days."""
        existing_days = self.merged_days()
        new_days = set(days) - existing_days
        if new_days or not self._table.note():
            day = col("day")
            words_df = explode_daily_words(_filter_by_days(posts, new_days), cleaner)
            increment = lit(1).cast("bigint")
            updates_df = words_df.select(
                "word",
                increment.alias("count"),
                day.alias("first_day"),
                day.alias("last_day"),
            )
            self._table.merge(
                updates_df,
                {"days": sorted(day.isoformat() for day in existing_days | new_days)},
            )
        return new_days

    def read(self) -> DataFrame:
        return self._table.read()


def _filter_by_days(posts: DataFrame, days: set[date]) -> DataFrame:
    """Filter posts to ``days``. The range predicate is pushed down, so files with only older posts are skipped."""
    if not days:
        return posts.limit(0)
    received_at = col("received_at")
    in_range = (received_at >= day_start(min(days))) & (
        received_at < day_start(max(days) + timedelta(days=1))
    )
    days_array = constant_array((day.isoformat() for day in sorted(days)), "date")
    return posts.filter(in_range & array_contains(days_array, utc_day(received_at)))


def _sum_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("count").alias("count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
