"""A binary linear classifier over term counts that scores raw text. Models are served in this format."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVCModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, coalesce, col, get, lit

from moodstream.execution import create_local_df
from moodstream.functions.arrays import bind
from moodstream.functions.lookups import (
    constant_array,
    vocabulary_indices,
    build_lookup,
)
from moodstream.functions.tokens import Cleaner
from moodstream.operators.words import filter_rows_with_tokens, with_words
from moodstream.sources import artefacts

KIND = "model"
_QUANTISATION_SCALE = 2.0**36


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier defined by a text cleaner, term weights in vocabulary order, and an intercept.

    A text's margin is the intercept plus the weight of every token occurrence; out-of-vocabulary tokens are
    ignored. The prediction is positive (1) if the margin is above 0, and negative (0) otherwise.
    """

    row_by_row: ClassVar[bool] = True
    cleaner: Cleaner
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fitted(
        cls,
        cleaner: Cleaner,
        terms: Sequence[str],
        weights: Iterable[float],
        intercept: float,
    ) -> LinearModel:
        """Build a model from fitted coefficients.

        Values are quantised to a fine binary precision at which sums are exact, so the margin does not
        depend on word order.
        """
        return cls(
            cleaner,
            dict(zip(terms, map(_quantise, weights), strict=True)),
            _quantise(intercept),
        )

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel, cleaner: Cleaner) -> LinearModel:
        """Convert a fitted CountVectorizer and LinearSVC pipeline, raising if margins or predictions would change."""
        if [type(stage) for stage in pipeline.stages] != [
            CountVectorizerModel,
            LinearSVCModel,
        ]:
            raise ValueError(
                "Only a pipeline of a CountVectorizerModel and then a LinearSVCModel can be adopted."
            )
        vectorizer, svm = pipeline.stages
        terms = vectorizer.vocabulary
        weights = svm.coefficients.toArray().tolist()
        error_conditions = {
            "it does not use plain term counts": vectorizer.getBinary()
            or vectorizer.getMinTF() not in (0, 1),
            "its SVM does not read the term counts": svm.getFeaturesCol()
            != vectorizer.getOutputCol(),
            "its terms and weights do not match one to one": not len(set(terms))
            == len(terms)
            == len(weights),
            "a weight is not finite": not all(
                map(math.isfinite, [*weights, svm.intercept])
            ),
            "its threshold is not 0": svm.getThreshold() != 0,
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise ValueError(
                f"The pipeline cannot be adopted with the same margins: {', and '.join(errors)}."
            )
        return cls(cleaner, dict(zip(terms, weights)), svm.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls.described_by(artefacts.read(spark, path, KIND))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write everything needed for scoring to a single file, atomically replacing any existing model."""
        artefacts.publish(spark, path, KIND, self.describe())

    @classmethod
    def described_by(cls, payload: Mapping[str, Any]) -> LinearModel:
        return cls(
            Cleaner.described_by(payload["cleaner"]),
            payload["weights"],
            payload["intercept"],
        )

    def describe(self) -> dict[str, Any]:
        return {
            "cleaner": self.cleaner.describe(),
            "weights": dict(self.weights),
            "intercept": self.intercept,
        }

    @property
    def usable_weights(self) -> dict[str, float]:
        """Term weights excluding stop words, which lets scoring skip stop word removal."""
        return {
            term: weight
            for term, weight in self.weights.items()
            if term not in self.cleaner.stop_words
        }

    def weight_lookup(self) -> Callable[[Column], Column]:
        """Return a function mapping a word to its weight, or to null for stop words and out-of-vocabulary words."""
        return build_lookup(self.usable_weights, "double")

    def margin(self, words: Column) -> Column:
        get_weight = self.weight_lookup()
        return aggregate(
            words,
            lit(self.intercept),
            lambda acc, word: acc + coalesce(get_weight(word), lit(0.0)),
        )

    def score(self, df: DataFrame, text_col: str = "value") -> DataFrame:
        """Add ``words``, ``margin`` and ``predicted`` to a batch or streaming DataFrame, keeping all rows."""
        return self._score_words(with_words(df, self.cleaner, text_col))

    def score_nonempty(self, df: DataFrame, text_col: str = "value") -> DataFrame:
        """Like ``score``, but drop rows with no tokens, since they carry no signal."""
        return self._score_words(filter_rows_with_tokens(df, self.cleaner, text_col))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``term``, ``term_index`` and ``weight``, with ``intercept`` repeated on every row."""
        rows = [
            (term, index, weight, self.intercept)
            for index, (term, weight) in enumerate(self.weights.items())
        ]
        return create_local_df(
            spark, rows, "term string, term_index int, weight double, intercept double"
        )

    def _score_words(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn("margin", self.margin(col("words")))
        return scored_df.withColumn("predicted", predict_label(col("margin")))


def predict_label(margin: Column) -> Column:
    return (margin > 0).cast("double")


def margins(models: Sequence[LinearModel], words: Column) -> Column:
    """Return an array with one margin per model, looking up each word only once across all models."""
    if not models:
        return array().cast("array<double>")
    weight_maps = [model.usable_weights for model in models]
    terms = list(
        dict.fromkeys(term for weight_map in weight_maps for term in weight_map)
    )

    def compute_margin(
        weight_map: Mapping[str, float], intercept: float, indices: Column
    ) -> Column:
        weights = constant_array(
            (weight_map.get(term, 0.0) for term in terms), "double"
        )
        return aggregate(
            indices, lit(intercept), lambda acc, index: acc + get(weights, index)
        )

    return bind(
        vocabulary_indices(terms, words),
        lambda indices: array(
            *(
                compute_margin(weight_map, model.intercept, indices)
                for weight_map, model in zip(weight_maps, models)
            )
        ),
    )


def text_margins(models: Sequence[LinearModel], text: Column) -> Column:
    """Compute ``margins`` from raw text, cleaning it only once if all models share a cleaner."""
    if len({model.cleaner for model in models}) > 1:
        return array(*(model.margin(model.cleaner.words(text)) for model in models))
    return margins(models, get_shared_cleaner(models).words(text))


def get_shared_cleaner(models: Sequence[LinearModel]) -> Cleaner:
    """Return the cleaner shared by models compared on the same tokens, raising if their cleaners differ."""
    cleaners = {model.cleaner for model in models} or {Cleaner(frozenset())}
    if len(cleaners) > 1:
        raise ValueError(
            "Models that are scored together must clean text in the same way."
        )
    return cleaners.pop()


def _quantise(value: float) -> float:
    return round(float(value) * _QUANTISATION_SCALE) / _QUANTISATION_SCALE
