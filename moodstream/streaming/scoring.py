"""Score streaming posts. Each prediction is computed on the row that holds its text, so no join is needed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from moodstream.execution import map_concurrently
from moodstream.models.calibration import CalibratedModel
from moodstream.models.catalog import ModelCatalog
from moodstream.models.classifier import TextClassifier, load_model, score_with_models
from moodstream.models.linear import LinearModel
from moodstream.operators.deliveries import latest_deliveries
from moodstream.operators.sentiment import with_prediction
from moodstream.sources import csv_files
from moodstream.sources.versioned import VersionedTable
from moodstream.streaming import runtime
from moodstream.streaming.runtime import DEFAULT_TRIGGER, Trigger

FEED_SCHEMA = "scored_at timestamp, post_id bigint, value string, predicted double, received_at timestamp"


def start_sentiment_feed(
    posts: DataFrame, model_path: str, output: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Score posts with any type of saved model and append ``FEED_SCHEMA`` rows to headerless CSV files.

    Posts without tokens are dropped. For a plain-text feed, ``post_id`` and ``received_at`` are null.
    """
    model = load_model(posts.sparkSession, model_path)

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            col(name) if name in posts.columns else lit(None).cast(data_type)
        ).alias(name)

    def score(df: DataFrame) -> DataFrame:
        return model.score_nonempty(df).select(
            "scored_at", "post_id", "value", "predicted", "received_at"
        )

    scored_at = current_timestamp().alias("scored_at")
    input_df = posts.select(
        scored_at,
        column_or_null("post_id", "bigint"),
        "value",
        column_or_null("received_at", "timestamp"),
    )
    options = {"file_format": "csv", "header": False, **csv_files.WRITE_OPTIONS}
    if model.row_by_row:
        return runtime.append_rows(score(input_df), output, trigger, **options)
    return runtime.append_batches(
        input_df, lambda batch_df: [score(batch_df)], output, trigger, **options
    )


def read_sentiment_feed(spark: SparkSession, output: str) -> DataFrame:
    feed_df = csv_files.read_csv(
        spark, runtime.rows_path(output), FEED_SCHEMA, header=False
    )
    return feed_df.select("scored_at", "post_id", "value", "predicted")


def start_serving(
    posts: DataFrame, model_path: str, output: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Load the model from ``model_path`` and append each delivery's margin and prediction to a Parquet table."""
    scored_df = LinearModel.load(posts.sparkSession, model_path).score_nonempty(posts)
    return runtime.append_rows(
        scored_df.select("post_id", "received_at", "margin", "predicted"),
        output,
        trigger,
    )


def read_served_predictions(spark: SparkSession, output: str) -> DataFrame:
    return runtime.read_rows(
        spark,
        output,
        "post_id bigint, received_at timestamp, margin double, predicted double",
    )


def start_serving_probabilities(
    posts: DataFrame, model_path: str, output: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Load a calibrated model from ``model_path`` and append each delivery's margin and positive-class probability."""
    scored_df = CalibratedModel.load(posts.sparkSession, model_path).score_nonempty(
        posts
    )
    return runtime.append_rows(
        scored_df.select("post_id", "received_at", "margin", "probability"),
        output,
        trigger,
    )


def read_probabilities(spark: SparkSession, output: str) -> DataFrame:
    return runtime.read_rows(
        spark,
        output,
        "post_id bigint, received_at timestamp, margin double, probability double",
    )


def start_serving_pairs(
    posts: DataFrame,
    model_paths: Mapping[str, Mapping[str, str]],
    output: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Score the feed with the saved classifiers in ``model_paths``, keyed by featuriser and then by learner.

    Appends one row per delivery and ``featuriser``, with one column per learner. Posts without tokens are dropped.
    """
    spark = posts.sparkSession

    def load_classifiers(paths: Mapping[str, str]) -> dict[str, TextClassifier]:
        return {
            learner: TextClassifier.load(spark, path) for learner, path in paths.items()
        }

    models = dict(
        zip(
            model_paths, map_concurrently(spark, load_classifiers, model_paths.values())
        )
    )

    def score_batch(batch_df: DataFrame) -> Iterator[DataFrame]:
        for featuriser, classifiers in models.items():
            scored_df = score_with_models(batch_df, classifiers)
            yield scored_df.select(
                "post_id",
                "received_at",
                lit(featuriser).alias("featuriser"),
                *classifiers,
            )

    return runtime.append_batches(
        posts.select("post_id", "received_at", "value"), score_batch, output, trigger
    )


def read_served_pairs(
    spark: SparkSession, output: str, learners: Iterable[str]
) -> DataFrame:
    prediction_fields = "".join(f", {learner} double" for learner in learners)
    return runtime.read_rows(
        spark,
        output,
        f"post_id bigint, received_at timestamp, featuriser string{prediction_fields}",
    )


def start_model_swap(
    posts: DataFrame,
    open_catalog: Callable[[], ModelCatalog],
    output: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Score each post with the model that was active at its arrival time, so replays give the same results.

    The catalogue is reopened for every micro-batch, so new models are picked up without a restart.
    """

    def score_batch(batch_df: DataFrame) -> Iterator[DataFrame]:
        scored_dfs = open_catalog().score_as_of_arrival(batch_df)
        return (
            df.select("post_id", "received_at", "model_id", "predicted")
            for df in scored_dfs
        )

    return runtime.append_batches(
        posts.select("post_id", "received_at", "value"), score_batch, output, trigger
    )


def read_model_swap(spark: SparkSession, output: str) -> DataFrame:
    return runtime.read_rows(
        spark,
        output,
        "post_id bigint, received_at timestamp, model_id bigint, predicted double",
    )


def start_latest_scores(
    posts: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert each post's latest text and prediction into a table with one row per post.

    The row with the latest ``received_at`` is kept, so out-of-order and duplicate deliveries do not affect the
    result. Posts are stored in the table because streaming state would grow without bound.
    """
    table = _latest_scores_table(posts.sparkSession, output)
    scored_df = with_prediction(posts.select("post_id", "received_at", "value"), model)
    writer = scored_df.writeStream.foreachBatch(
        runtime.make_idempotent_handler(table.note, table.upsert)
    )
    return runtime.start(posts.sparkSession, writer, output, trigger)


def read_latest_scores(spark: SparkSession, output: str) -> DataFrame:
    return _latest_scores_table(spark, output).read()


def _latest_scores_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/table", latest_deliveries)
