"""Combine any featuriser and classifier into a persistable model that scores raw text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodstream.models import linear
from moodstream.models.featurisers import TextFeaturiser
from moodstream.models.linear import LinearModel
from moodstream.operators.words import filter_rows_with_tokens
from moodstream.sources import artefacts

ARTEFACT_KIND = "classifier"
_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (
        classification.LinearSVCModel,
        classification.RandomForestClassificationModel,
        classification.LogisticRegressionModel,
        classification.NaiveBayesModel,
    )
}


@dataclass(frozen=True)
class TextClassifier:
    """A pipeline of text cleaning, a fitted featuriser and a fitted MLlib classifier."""

    featuriser: TextFeaturiser
    learned: classification.ClassificationModel

    @property
    def cleaner(self):
        return self.featuriser.cleaner

    @property
    def row_by_row(self) -> bool:
        return self.featuriser.fitted.row_by_row

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        manifest = artefacts.read(spark, path, ARTEFACT_KIND)
        parts_dir = f"{path}/{manifest['parts']}"
        mllib_model = _MODEL_CLASSES[manifest["learner"]].load(f"{parts_dir}/learner")
        return cls(TextFeaturiser.restore(spark, parts_dir, manifest), mllib_model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save everything needed for scoring to one directory, replacing any existing model."""
        parts = artefacts.new_parts_name()
        self.learned.save(f"{path}/{parts}/learner")
        manifest = {
            "parts": parts,
            "learner": type(self.learned).__name__,
            **self.featuriser.store(f"{path}/{parts}"),
        }
        artefacts.publish(spark, path, ARTEFACT_KIND, manifest)

    def score_nonempty(self, df: DataFrame, text_col: str = "value") -> DataFrame:
        """Drop rows without tokens and add ``predicted``."""
        return score_with_models(df, {"predicted": self}, text_col)


def load_model(spark: SparkSession, path: str) -> LinearModel | TextClassifier:
    """Load either model type from ``path``. Both expose ``cleaner``, ``row_by_row`` and ``score_nonempty``."""
    is_linear = (
        artefacts.read(spark, path, linear.KIND, ARTEFACT_KIND)["kind"] == linear.KIND
    )
    return (LinearModel if is_linear else TextClassifier).load(spark, path)


def score_with_models(
    df: DataFrame, models: Mapping[str, TextClassifier], text_col: str = "value"
) -> DataFrame:
    """Drop rows without tokens and add a prediction column named after each model. Models must share a featuriser."""
    featurisers = {model.featuriser for model in models.values()}
    if len(featurisers) != 1:
        raise ValueError(
            "Models that are scored side by side must share one fitted featuriser."
        )
    featuriser = featurisers.pop()
    words_df = filter_rows_with_tokens(df, featuriser.cleaner, text_col)
    tokens_df = words_df.withColumn(
        "tokens", featuriser.cleaner.without_stop_words(col("words"))
    ).drop("words")
    scored_df = featuriser.fitted.vectorize(tokens_df)
    for name, model in models.items():
        scored_df = model.learned.transform(scored_df).select(
            *scored_df.columns, col("prediction").alias(name)
        )
    return scored_df.select(*df.columns, *models)
