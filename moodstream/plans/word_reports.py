"""Word frequency reports: counts, rankings and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.jobs import archives
from moodstream.operators import diagnostics, words
from moodstream.session import create_scratch_dir
from moodstream.sources.tables import Tables


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the corpus into one row per word occurrence, with its token position in the post."""
    tables = Tables(spark, data_dir)
    return words.explode_words_with_position(
        tables.corpus(), tables.cleaner(), "id", text="text"
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the feed."""
    tables = Tables(spark, data_dir)
    return words.word_counts(tables.posts(), tables.cleaner())


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in the feed."""
    return words.top_words(word_counts(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten fastest-rising words, which an all-time ranking would miss."""
    tables = Tables(spark, data_dir)
    return words.trending_words(tables.posts(), tables.cleaner())


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's daily vocabulary growth, for sizing word-count state and embeddings."""
    tables = Tables(spark, data_dir)
    return words.vocabulary_growth(tables.posts(), tables.cleaner())


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest frequent words with no sentiment signal as stop words."""
    tables = Tables(spark, data_dir)
    return diagnostics.stop_word_candidates(tables.corpus(), tables.cleaner())


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two batches of full days into all-time word totals, repeating the second to exercise idempotency."""
    tables = Tables(spark, data_dir)
    posts, cleaner = tables.posts(), tables.cleaner()
    days = archives.collect_days(tables.read("posts"))
    earlier_days = days[: len(days) // 2]
    later_days = days[len(days) // 2 :]
    totals = archives.WordTotals(spark, create_scratch_dir(spark, "word-totals"))
    for batch_days in (earlier_days, later_days, later_days):
        totals.merge(posts, batch_days, cleaner)
    return totals.read()
