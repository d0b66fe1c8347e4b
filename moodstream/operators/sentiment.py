"""Feed sentiment reports for a single model, by word, tag, author and hour."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    timestamp_micros,
    when,
)

from moodstream.functions import text
from moodstream.functions.numbers import to_decimal
from moodstream.functions.times import MICROS_PER_HOUR, period_number, utc_day
from moodstream.models.linear import LinearModel
from moodstream.operators.deliveries import get_first_deliveries
from moodstream.operators.ranking import with_range_slices, top_k_per_group
from moodstream.operators.words import TOP_WORDS, most_frequent_first


def with_prediction(posts: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted``, which is null for a post without tokens."""
    predicted = when(model.cleaner.has_token(col("words")), col("predicted"))
    return model.score(posts).withColumn("predicted", predicted).drop("words", "margin")


def top_words_by_sentiment(
    posts: DataFrame, model: LinearModel, k: int = TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most frequent words per day and predicted sentiment."""
    scored = model.score(posts).withColumn("day", utc_day(col("received_at")))
    words = scored.select("day", "predicted", explode("words").alias("word"))
    counts = (
        words.filter(~model.cleaner.is_stop_word(col("word")))
        .groupBy("day", "predicted", "word")
        .count()
    )
    ranked = top_k_per_group(counts, ["day", "predicted"], most_frequent_first(), k)
    return ranked.select("day", "predicted", "rank", "word", "count")


def tag_sentiment(posts: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the post count, scored post count and positive share for each hashtag and mention.

    Posts are scored before deduplication, so only tags and predictions are shuffled to find first deliveries.
    """
    tags = text.tags(col("value")).alias("tags")
    tagged = with_prediction(posts, model).select(
        "post_id", "received_at", "predicted", tags
    )
    return (
        get_first_deliveries(tagged)
        .select(explode("tags").alias("tag"), "predicted")
        .groupBy("tag")
        .agg(
            count("*").alias("n_posts"),
            count("predicted").alias("n_scored"),
            avg("predicted").alias("positive_share"),
        )
    )


def author_sentiment(posts: DataFrame, model: LinearModel) -> DataFrame:
    """Compute each author's post count, positive share, latest prediction and number of sentiment changes.

    One author may account for much of the feed. To avoid sending all their posts to one task, changes
    are counted within evenly sized range partitions and then across partition boundaries.
    """
    predictions = with_prediction(posts, model).select(
        "post_id", "received_at", "author_id", "predicted"
    )
    valid_df = get_first_deliveries(predictions).filter(
        col("author_id").isNotNull() & col("predicted").isNotNull()
    )

    predicted = col("predicted")
    window = Window.partitionBy("author_id", "slice").orderBy("received_at", "post_id")
    partition_stats = (
        with_range_slices(valid_df, "author_id", "received_at", "post_id")
        .withColumns(
            {
                "before": lag(predicted).over(window),
                "after": lead(predicted).over(window),
            }
        )
        .groupBy("author_id", "slice")
        .agg(
            count("*").alias("n_posts"),
            F.sum(predicted).alias("n_positive"),
            count_if(predicted != col("before")).alias("n_flips"),
            F.max(when(col("before").isNull(), predicted)).alias("first"),
            F.max(when(col("after").isNull(), predicted)).alias("last"),
        )
    )
    changed_at_boundary = col("first") != lag("last").over(
        Window.partitionBy("author_id").orderBy("slice")
    )
    return (
        partition_stats.withColumn("flips_at_seam", changed_at_boundary)
        .groupBy("author_id")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            (F.sum("n_positive") / F.sum("n_posts")).alias("positive_share"),
            max_by("last", "slice").alias("last_predicted"),
            (F.sum("n_flips") + count_if("flips_at_seam")).alias("n_flips"),
        )
    )


def negative_spikes(
    posts: DataFrame,
    model: LinearModel,
    baseline_hours: int = 24,
    min_rows: int = 20,
    min_increase: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Compare the negative share for each arrival hour with a trailing baseline and flag spikes.

    An hour is a spike if it has at least ``min_rows`` posts and exceeds the baseline by at least ``min_increase``.
    The comparison uses exact integer arithmetic, so an increase of exactly ``min_increase`` qualifies.
    """
    hourly_counts = (
        model.score_nonempty(posts)
        .groupBy(period_number(col("received_at"), MICROS_PER_HOUR).alias("hour"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("predicted") == 0).alias("n_negative"),
        )
    )
    lookback = Window.orderBy("hour").rangeBetween(-baseline_hours, -1)
    with_baseline = hourly_counts.withColumns(
        {
            "baseline_rows": F.sum("n_rows").over(lookback),
            "baseline_negative": F.sum("n_negative").over(lookback),
        }
    )
    n_rows, n_negative, baseline_rows, baseline_negative = (
        to_decimal(col(name))
        for name in ("n_rows", "n_negative", "baseline_rows", "baseline_negative")
    )
    scaled_increase = n_negative * baseline_rows - baseline_negative * n_rows
    meets_threshold = (
        scaled_increase * min_increase.denominator
        >= n_rows * baseline_rows * min_increase.numerator
    )
    return with_baseline.select(
        timestamp_micros(col("hour") * MICROS_PER_HOUR).alias("hour_start"),
        "n_rows",
        (col("n_negative") / col("n_rows")).alias("negative_share"),
        (col("baseline_negative") / col("baseline_rows")).alias("baseline_share"),
        coalesce((col("n_rows") >= min_rows) & meets_threshold, lit(False)).alias(
            "is_spike"
        ),
    )
