"""Batch scoring of the stored feed with published models: predictions, sentiment reports and drift metrics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from moodstream.execution import create_local_df, map_concurrently
from moodstream.jobs import archives, repairs
from moodstream.models.catalog import PublishedModel
from moodstream.models.linear import LinearModel
from moodstream.operators import diagnostics, sentiment
from moodstream.session import create_scratch_dir
from moodstream.sources.tables import Tables


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's margin and prediction for every delivery."""
    scored = diagnostics.score_with_known_count(*_load_posts_and_model(spark, data_dir))
    return scored.select("post_id", "received_at", "n_known", "margin", "predicted")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three words that contribute most to each post's margin."""
    return diagnostics.explain_predictions(*_load_posts_and_model(spark, data_dir))


def top_words_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per day, separately for positive and negative posts."""
    return sentiment.top_words_by_sentiment(*_load_posts_and_model(spark, data_dir))


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment by hashtag and by mentioned account."""
    return sentiment.tag_sentiment(*_load_posts_and_model(spark, data_dir))


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's sentiment and how often it changes."""
    return sentiment.author_sentiment(*_load_posts_and_model(spark, data_dir))


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of negative posts and flag spikes relative to the preceding day."""
    return sentiment.negative_spikes(*_load_posts_and_model(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current model's daily out-of-vocabulary rate, which signals when it needs retraining."""
    return diagnostics.vocabulary_coverage(*_load_posts_and_model(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily margin quantiles to detect drift without labels."""
    return diagnostics.margin_quantiles(*_load_posts_and_model(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed predictions that differ between each pair of model versions."""
    tables = Tables(spark, data_dir)
    return diagnostics.model_disagreement(tables.posts(), tables.catalog())


def backfill_scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily archive with the first model, backfill from the current model's start date, and summarise."""
    tables = Tables(spark, data_dir)
    posts, catalog = tables.posts(), tables.catalog()
    path = create_scratch_dir(spark, "archive")
    archives.archive_scores(posts, catalog.first(), path)
    archives.backfill_scores(posts, catalog.current(), path)
    return archives.archive_summary(archives.read_archive(spark, path))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each published model, then summarise it and count its positive predictions on the corpus."""
    tables = Tables(spark, data_dir)
    models_dir = create_scratch_dir(spark, "models")

    def round_trip_model(entry: PublishedModel) -> PublishedModel:
        path = f"{models_dir}/{entry.model_id}"
        entry.model.save(spark, path)
        return replace(entry, model=LinearModel.load(spark, path))

    def summarise_models(entries: list[PublishedModel]) -> DataFrame:
        reloaded = map_concurrently(spark, round_trip_model, entries)
        summary_rows = [
            (entry.model_id, len(entry.model.weights), entry.model.intercept)
            for entry in reloaded
        ]
        scored = diagnostics.margins_by_model(tables.corpus(), reloaded)
        positive_counts = scored.groupBy("model_id").agg(
            count_if(col("margin") > 0).alias("n_positive")
        )
        summaries = create_local_df(
            spark, summary_rows, "model_id bigint, n_terms bigint, intercept double"
        )
        return summaries.join(positive_counts, "model_id", "left").fillna(
            {"n_positive": 0}
        )

    return tables.catalog().report(summarise_models)


def rescore_missed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's logged prediction, falling back to the current model if it is missing or late."""
    tables = Tables(spark, data_dir)
    path = create_scratch_dir(spark, "completed")
    repairs.write_completed_predictions(
        tables.posts(), tables.read("prediction_log"), tables.current_model(), path
    )
    return repairs.read_completed_predictions(spark, path)


def _load_posts_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LinearModel]:
    tables = Tables(spark, data_dir)
    return tables.posts(), tables.current_model()
