"""Text cleaning queries: the full pipeline on the feed, and each step in isolation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from moodstream.functions import text
from moodstream.functions.tokens import Cleaner
from moodstream.jobs import archives
from moodstream.session import create_scratch_dir
from moodstream.sources.stop_lists import stop_words_from_lines
from moodstream.sources.tables import Tables


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the space-separated cleaned tokens and token count for each delivery."""
    tables = Tables(spark, data_dir)
    return _clean_posts(tables.posts(), tables.cleaner())


def clean_text_full_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed with entire URLs removed, so that parts of URLs do not become tokens."""
    tables = Tables(spark, data_dir)
    n_links = text.count_links(col("value")).alias("n_links")
    return _clean_posts(tables.posts(), tables.cleaner(whole_links=True), n_links)


def drop_custom_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed with a custom stop word list and count the occurrences it removes."""
    tables = Tables(spark, data_dir)
    cleaner = Cleaner(stop_words_from_lines(tables.read("custom_stop_lines"), "line"))
    tokenized = tables.posts().withColumn("words", cleaner.words(col("value")))
    return tokenized.withColumn(
        "tokens", cleaner.without_stop_words(col("words"))
    ).select(
        "post_id",
        "received_at",
        array_join("tokens", " ").alias("clean_tokens"),
        (size("words") - size("tokens")).alias("n_dropped"),
    )


def preprocess_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed as stored for downstream jobs: comma-separated tokens, excluding posts with none."""
    tables = Tables(spark, data_dir)
    path = f"{create_scratch_dir(spark, 'clean-feed')}/table"
    archives.write_clean_feed(tables.posts(), tables.cleaner(), path)
    return archives.read_clean_feed(spark, path)


def strip_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove any leading URL prefix from each delivery."""
    return _apply_step_to_feed(spark, data_dir, text.strip_link_prefix)


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove @-mentions from each delivery."""
    return _apply_step_to_feed(spark, data_dir, text.strip_mentions)


def strip_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hashtags from each delivery."""
    return _apply_step_to_feed(spark, data_dir, text.strip_hashtags)


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace non-letter characters with spaces in each labelled post."""
    return _apply_step_to_corpus(spark, data_dir, text.strip_non_letters)


def squeeze_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each labelled post and collapse quotes and whitespace into single spaces."""
    return _apply_step_to_corpus(spark, data_dir, text.squeeze_spaces)


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each labelled post to lowercase."""
    return _apply_step_to_corpus(spark, data_dir, text.lowercase)


def drop_short_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove one- and two-character words from each labelled post."""
    return _apply_step_to_corpus(spark, data_dir, text.drop_short_words)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each labelled post on whitespace into lowercase tokens, with no other cleaning."""
    tokenized = (
        Tables(spark, data_dir)
        .corpus()
        .withColumn("pieces", text.tokenize(col("text")))
    )
    return tokenized.select(
        "id",
        array_join("pieces", " ").alias("tokens"),
        size("pieces").alias("n_tokens"),
    )


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words case-insensitively from each labelled post, with no other cleaning."""
    tables = Tables(spark, data_dir)
    tokenized = tables.corpus().withColumn(
        "pieces", text.split_on_whitespace(col("text"))
    )
    return tokenized.withColumn(
        "kept", tables.cleaner().without_stop_words_in_any_case(col("pieces"))
    ).select(
        "id",
        array_join("kept", " ").alias("kept"),
        size("kept").alias("n_kept"),
        (size("pieces") - size("kept")).alias("n_dropped"),
    )


def _clean_posts(posts: DataFrame, cleaner: Cleaner, *extra_cols: Column) -> DataFrame:
    return posts.withColumn("tokens", cleaner.tokens(col("value"))).select(
        "post_id",
        "received_at",
        array_join("tokens", " ").alias("clean_tokens"),
        size("tokens").alias("n_tokens"),
        *extra_cols,
    )


def _apply_step_to_feed(
    spark: SparkSession, data_dir: str, step: Callable[[Column], Column]
) -> DataFrame:
    posts = Tables(spark, data_dir).read("posts")
    return posts.select("post_id", "received_at", step(col("value")).alias("cleaned"))


def _apply_step_to_corpus(
    spark: SparkSession, data_dir: str, step: Callable[[Column], Column]
) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .read("labelled_posts")
        .select("id", step(col("text")).alias("cleaned"))
    )
