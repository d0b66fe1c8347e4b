"""Operators for tokenizing text, exploding tokens into rows and counting words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_sub,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    posexplode,
    when,
)

from moodstream.execution import with_column_once
from moodstream.functions.times import utc_day
from moodstream.functions.tokens import Cleaner
from moodstream.operators.ranking import top_k_overall, top_k_per_group

TOP_WORDS = 10


def with_words(df: DataFrame, cleaner: Cleaner, text: str = "value") -> DataFrame:
    """Add the array column ``words``, containing the tokens before stop word removal."""
    return with_column_once(df, "words", cleaner.words(col(text)))


def filter_rows_with_tokens(
    df: DataFrame, cleaner: Cleaner, text: str = "value"
) -> DataFrame:
    """Add ``words`` and keep rows with at least one word that is not a stop word."""
    return with_words(df, cleaner, text).filter(cleaner.has_token(col("words")))


def explode_words(
    df: DataFrame, cleaner: Cleaner, *keep_cols: Column | str, text: str = "value"
) -> DataFrame:
    """Return one row per token occurrence, with ``keep_cols`` and a ``word`` column.

    Stop words are filtered after the explode, which keeps the step in a single whole-stage codegen loop.
    """
    words = df.select(*keep_cols, explode(cleaner.words(col(text))).alias("word"))
    return words.filter(~cleaner.is_stop_word(col("word")))


def explode_words_with_position(
    df: DataFrame, cleaner: Cleaner, *keep_cols: str, text: str = "value"
) -> DataFrame:
    """Explode tokens like ``explode_words``, adding each word's ``position`` among the tokens of its row."""
    return df.select(
        *keep_cols, posexplode(cleaner.tokens(col(text))).alias("position", "word")
    )


def word_counts(df: DataFrame, cleaner: Cleaner, text: str = "value") -> DataFrame:
    """Return the ``count`` of each ``word``. Partial aggregation limits a hot key to one shuffled row per task."""
    return explode_words(df, cleaner, text=text).groupBy("word").count()


def most_frequent_first() -> list[Column]:
    return [desc("count"), asc("word")]


def top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words with their ``rank``, breaking ties alphabetically."""
    return top_k_overall(counts, most_frequent_first(), k)


def explode_daily_words(posts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return the arrival ``day`` and ``word`` for each token occurrence in the feed."""
    return explode_words(
        posts.withColumn("day", utc_day(col("received_at"))), cleaner, "day"
    )


def trending_words(
    posts: DataFrame, cleaner: Cleaner, k: int = TOP_WORDS, min_count: int = 5
) -> DataFrame:
    """Return each day's top ``k`` words by day-over-day growth, ``count / (previous_count + 1)``.

    The feed's first day is excluded because it has no baseline.
    """
    first_day = posts.agg(utc_day(F.min("received_at"))).scalar()
    word_window = Window.partitionBy("word").orderBy("day")
    seen_previous_day = lag("day").over(word_window) == date_sub("day", 1)
    daily_growth = (
        explode_daily_words(posts, cleaner)
        .groupBy("day", "word")
        .count()
        .withColumn(
            "previous_count",
            when(seen_previous_day, lag("count").over(word_window)).otherwise(0),
        )
        .filter((col("count") >= min_count) & (col("day") > first_day))
        .withColumn("growth", col("count") / (col("previous_count") + 1))
    )
    ranked = top_k_per_group(
        daily_growth, ["day"], [desc("growth"), *most_frequent_first()], k
    )
    return ranked.select("day", "rank", "word", "count", "previous_count", "growth")


def vocabulary_growth(
    posts: DataFrame, cleaner: Cleaner, precision_bits: int = 14
) -> DataFrame:
    """Compute daily token counts and approximate daily and cumulative distinct word counts.

    Each day is aggregated into one HyperLogLog sketch, with a standard error of 0.8% at 14 bits. Words are
    never shuffled, and the cumulative union reads one row per day.
    """
    daily_sketches = (
        explode_daily_words(posts, cleaner)
        .groupBy("day")
        .agg(
            count("*").alias("n_tokens"),
            hll_sketch_agg("word", precision_bits).alias("sketch"),
        )
    )
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "day",
        "n_tokens",
        hll_sketch_estimate("sketch").alias("day_words"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "words_so_far"
        ),
    )
