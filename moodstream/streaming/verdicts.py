"""Join the post stream with a separate scorer's prediction stream on post id and event time.

A prediction matches a delivery if it has the same ``post_id`` and is scored 0 to ``wait_minutes`` minutes after it,
inclusive. ``max_disorder`` is the watermark delay: how far a row may lag behind the latest event time in its
stream. The default covers streams in which any row may be an hour early or late.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from moodstream.execution import create_local_df, scratch_tables
from moodstream.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, period_number
from moodstream.operators.copies import (
    pack_rows_by_key,
    collapse_duplicates,
    expand_duplicates,
)
from moodstream.sources import feeds
from moodstream.sources.folders import Folder
from moodstream.streaming import runtime
from moodstream.streaming.runtime import DEFAULT_TRIGGER, Trigger

WAIT_MINUTES = 10
WATERMARK_DELAY = "3 hours"
_COMPLETION_MARKER_SCHEMA = "until timestamp"


def join_predictions(
    posts: DataFrame,
    verdicts: DataFrame,
    wait_minutes: int = WAIT_MINUTES,
    max_disorder: str = WATERMARK_DELAY,
) -> DataFrame:
    """Join each delivery with its matching predictions; ``n_pairs`` counts the identical pairs a row represents.

    The watermarks and the time range condition let Spark evict state for rows that can no longer match. The join
    key includes the arrival hour, which spreads a frequently redelivered post across tasks; each prediction is
    exploded to every hour it could match, usually just one. Exact duplicates cannot be spread by any key, so
    they are collapsed to counts before entering the join and its state.
    """
    wait = F.expr(f"interval {int(wait_minutes)} minutes")
    received_at = col("received_at")
    scored_at = col("scored_at")
    left_df = collapse_duplicates(
        posts.select("post_id", "received_at", "value"), "n_posts"
    ).withColumn("hour", _hour(received_at))
    right_df = collapse_duplicates(
        verdicts.select("post_id", "scored_at", "predicted"), "n_verdicts"
    ).select(
        col("post_id").alias("scored_id"),
        "scored_at",
        "predicted",
        "n_verdicts",
        explode(sequence(_hour(scored_at - wait), _hour(scored_at))).alias(
            "answered_hour"
        ),
    )
    keys_match = (col("post_id") == col("scored_id")) & (
        col("hour") == col("answered_hour")
    )
    joined_df = left_df.withWatermark("received_at", max_disorder).join(
        right_df.withWatermark("scored_at", max_disorder),
        keys_match & (scored_at >= received_at) & (scored_at <= received_at + wait),
    )
    n_pairs = (col("n_posts") * col("n_verdicts")).alias("n_pairs")
    return joined_df.select(
        "post_id", "received_at", "scored_at", "value", "predicted", n_pairs
    )


def start_joining(
    posts: DataFrame,
    verdicts: DataFrame,
    output: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append the output of ``join_predictions`` to a Parquet table, one row per matched pair."""
    joined_df = join_predictions(posts, verdicts)
    return runtime.append_batches(
        joined_df,
        lambda batch_df: expand_duplicates(batch_df, "n_pairs"),
        output,
        trigger,
    )


def read_joined(spark: SparkSession, output: str) -> DataFrame:
    schema = "post_id bigint, received_at timestamp, scored_at timestamp, value string, predicted double"
    return runtime.read_rows(spark, output, schema)


def start_unscored_report(
    posts: DataFrame,
    verdicts: DataFrame,
    output: str,
    wait_minutes: int = WAIT_MINUTES,
    max_disorder: str = WATERMARK_DELAY,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Report deliveries with no valid prediction: ``failed`` if only null predictions matched, else ``missing``.

    This avoids a join. Event time is bucketed into periods of ``wait_minutes``, so a delivery's wait interval spans
    the end of its own period and the start of the next. Only a post's last prediction in the first period and its
    first prediction in the second are needed. A state row costs far more than the events it holds, so events are
    packed into arrays per period, with duplicates as counts, and grouped by post only after the window closes.

    A delivery is finalised once both watermarks pass its wait interval, or when ``mark_complete`` signals the end
    of input. Rows with a null ``post_id`` are heartbeats, which advance one stream's watermark and are never
    reported. Spark checkpoints only the minimum watermark, so both streams must advance again after a restart.
    """
    wait = F.expr(f"interval {int(wait_minutes)} minutes")
    Folder(posts.sparkSession, f"{output}/complete").create()
    flush_time = col("until") + F.expr(f"interval {max_disorder}") + 3 * wait

    def pack_events(df: DataFrame, time_col: str, kind: Column) -> DataFrame:
        completions_df = feeds.read_parquet_stream(
            df.sparkSession, f"{output}/complete", _COMPLETION_MARKER_SCHEMA
        )
        markers_df = completions_df.select(
            flush_time.alias("until"), lit("mark").alias("kind")
        )
        period = period_number(
            col(time_col), int(wait_minutes) * MICROS_PER_MINUTE
        ).alias("period")
        keyed_df = df.select(
            period, kind.alias("kind"), "post_id", unix_micros(time_col).alias("micros")
        )
        packed_df = pack_rows_by_key(keyed_df, ["period", "kind"], "n_copies").select(
            timestamp_micros(array_max("micros")).alias("until"),
            "kind",
            struct("post_id", "micros", "n_copies").alias("bundle"),
        )
        return packed_df.unionByName(
            markers_df, allowMissingColumns=True
        ).withWatermark("until", max_disorder)

    prediction_kind = when(col("predicted").isNull(), "failure").otherwise("verdict")
    events_df = pack_events(posts, "received_at", lit("delivery")).unionByName(
        pack_events(verdicts, "scored_at", prediction_kind)
    )

    is_delivery = col("kind") == "delivery"
    sliding_window = window(
        "until", f"{2 * wait_minutes} minutes", f"{wait_minutes} minutes"
    )
    windowed_df = (
        events_df.withColumn("window", sliding_window)
        .filter((col("until") < col("window.start") + wait) | ~is_delivery)
        .withColumn("content", xxhash64("bundle"))
        .groupBy("window", "kind", "content")
        .agg(collect_list("bundle").alias("bundles"))
    )

    def aggregate_by_post(closed_windows_df: DataFrame) -> DataFrame:
        packed_df = closed_windows_df.select(
            col("window.start").alias("start"), "kind", inline("bundles")
        )
        unpacked_df = packed_df.select(
            "start", "kind", inline(arrays_zip("post_id", "micros", "n_copies"))
        )
        event_time = timestamp_micros("micros")
        in_first_period = event_time < col("start") + wait
        agg_exprs = {}
        for name in ("verdict", "failure"):
            agg_exprs[f"last_{name}"] = F.max(
                when((col("kind") == name) & in_first_period, event_time)
            )
            agg_exprs[f"next_{name}"] = F.min(
                when((col("kind") == name) & ~in_first_period, event_time)
            )
        return unpacked_df.groupBy(
            "start", "post_id", when(is_delivery, col("micros")).alias("arrival")
        ).agg(
            F.sum("n_copies").alias("n_copies"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )

    def find_unscored(closed_windows_df: DataFrame) -> Iterator[DataFrame]:
        post_window = Window.partitionBy("start", "post_id")
        received_at = col("received_at")

        def has_match(kind: str) -> Column:
            last_time = F.max(f"last_{kind}").over(post_window)
            next_time = F.max(f"next_{kind}").over(post_window)
            return coalesce(
                (last_time >= received_at) | (next_time <= received_at + wait),
                lit(False),
            )

        reason = (
            when(has_match("verdict"), None)
            .when(has_match("failure"), "failed")
            .otherwise("missing")
        )
        status_df = (
            aggregate_by_post(closed_windows_df)
            .withColumn("received_at", timestamp_micros("arrival"))
            .withColumn("reason", reason)
        )
        unscored_df = status_df.dropna(subset=["post_id", "received_at", "reason"])
        # Materialise first: ``expand_duplicates`` reads its input twice, which would rerun the stateful aggregation.
        with scratch_tables(closed_windows_df.sparkSession, "unscored") as materialise:
            yield from expand_duplicates(
                materialise(
                    unscored_df.select("post_id", "received_at", "reason", "n_copies")
                ),
                "n_copies",
            )

    return runtime.append_batches(
        windowed_df, find_unscored, output, trigger, emits_on_watermark=True
    )


def mark_complete(spark: SparkSession, output: str, until: datetime) -> None:
    """Write a completion marker for the report in ``output``: both feeds have ended, with no post after ``until``.

    The next micro-batch then finalises the remaining deliveries. Call this once the job has caught up with the feeds.
    """
    create_local_df(spark, [(until,)], _COMPLETION_MARKER_SCHEMA).write.mode(
        "append"
    ).parquet(f"{output}/complete")


def read_unscored(spark: SparkSession, output: str) -> DataFrame:
    return runtime.read_rows(
        spark, output, "post_id bigint, received_at timestamp, reason string"
    )


def _hour(timestamp: Column) -> Column:
    return period_number(timestamp, MICROS_PER_HOUR)
