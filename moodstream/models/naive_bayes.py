"""Multinomial naive Bayes on term counts, with add-one smoothing of likelihoods and priors.

The model consists only of counts, so one aggregation fits both the vocabulary and the model. Counts are
additive, so a single pass can be reused for every cross-validation fold or vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_max, col, exp, get, lit, when

from moodstream.execution import collect_bounded, create_local_df
from moodstream.functions.arrays import index_of_max
from moodstream.functions.lookups import constant_array
from moodstream.functions.tokens import Cleaner
from moodstream.models.linear import LinearModel, margins
from moodstream.models.vocabulary import DEFAULT_RULE, VocabularyRule, term_statistics

MAX_CLASSES = 100


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: the training row count per class, and each term's counts in ascending class order."""

    cleaner: Cleaner
    class_rows: Mapping[float, int]
    occurrences: Mapping[str, Sequence[int]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        cleaner: Cleaner,
        rule: VocabularyRule = DEFAULT_RULE,
        allow_empty: bool = False,
    ) -> NaiveBayes:
        """Fit on the ``class`` and ``text`` columns, using the classes present in the data."""
        class_counts = dict(
            collect_bounded(df.groupBy("class").count(), MAX_CLASSES, "classes")
        )
        tokenized_df = df.select("class", cleaner.tokens(col("text")).alias("tokens"))
        return cls.from_statistics(
            term_statistics(tokenized_df, "class"),
            class_counts,
            cleaner,
            rule,
            allow_empty,
        )

    @classmethod
    def from_statistics(
        cls,
        term_stats_df: DataFrame,
        class_counts: Mapping[float, int],
        cleaner: Cleaner,
        rule: VocabularyRule = DEFAULT_RULE,
        allow_empty: bool = False,
    ) -> NaiveBayes:
        """Fit on ``term_statistics`` grouped by ``class`` and, optionally, additional columns."""
        class_sums = (
            F.sum(when(col("class") == label, col("n_occurrences")).otherwise(0))
            for label in sorted(class_counts)
        )
        totals_df = term_stats_df.groupBy("term").agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.sum("n_rows").alias("n_rows"),
            array(*class_sums).alias("by_class"),
        )
        return cls(
            cleaner,
            class_counts,
            {row.term: row.by_class for row in rule.choose(totals_df, allow_empty)},
        )

    @property
    def classes(self) -> list[float]:
        return sorted(self.class_rows)

    def with_top_terms(self, max_terms: int) -> NaiveBayes:
        """Return a copy limited to the top ``max_terms`` terms, equivalent to refitting with that vocabulary size."""
        return replace(
            self, occurrences=dict(list(self.occurrences.items())[:max_terms])
        )

    def log_prior(self, label: float) -> float:
        return math.log(
            (self.class_rows[label] + 1)
            / (sum(self.class_rows.values()) + len(self.class_rows))
        )

    def log_likelihoods(self, label: float) -> list[float]:
        counts = self._occurrences_in(label)
        total = sum(counts) + len(counts)
        return [math.log((count + 1) / total) for count in counts]

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one row per class and term, with the term count, log likelihood and class log prior."""
        rows = [
            (label, *values, self.log_prior(label))
            for label in self.classes
            for values in zip(
                self.occurrences,
                self._occurrences_in(label),
                self.log_likelihoods(label),
            )
        ]
        schema = "class double, term string, n_occurrences bigint, log_likelihood double, log_prior double"
        return create_local_df(spark, rows, schema)

    def log_odds(self) -> LinearModel:
        """Convert a binary (0/1) model to a ``LinearModel`` for serving, whose margin is the log odds of class 1."""
        if not set(self.class_rows) <= {0, 1}:
            raise ValueError(f"Log odds need the classes 0 and 1, not {self.classes}.")
        if len(self.class_rows) < 2:
            intercept = 1.0 if 1 in self.class_rows else -1.0
            return LinearModel(
                self.cleaner, dict.fromkeys(self.occurrences, 0.0), intercept
            )
        negative = self._class_model(0)
        positive = self._class_model(1)
        weights = {
            term: weight - negative.weights[term]
            for term, weight in positive.weights.items()
        }
        return LinearModel(
            self.cleaner, weights, positive.intercept - negative.intercept
        )

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the most probable class as ``predicted``, and its ``probability``. Ties resolve to the lowest label."""
        if not self.class_rows:
            raise ValueError("The model was fitted on no rows.")
        class_models = [self._class_model(label) for label in self.classes]
        scored_df = df.withColumn(
            "scores", margins(class_models, self.cleaner.words(col(text_col)))
        )
        scores = col("scores")
        # Subtract the maximum score to keep the softmax numerically stable for long texts.
        normaliser = aggregate(
            scores, lit(0.0), lambda acc, score: acc + exp(score - array_max(scores))
        )
        predicted = get(constant_array(self.classes, "double"), index_of_max(scores))
        return scored_df.withColumns(
            {"predicted": predicted, "probability": 1 / normaliser}
        ).drop("scores")

    def _class_model(self, label: float) -> LinearModel:
        terms = list(self.occurrences)
        return LinearModel.fitted(
            self.cleaner, terms, self.log_likelihoods(label), self.log_prior(label)
        )

    def _occurrences_in(self, label: float) -> list[int]:
        class_index = self.classes.index(label)
        return [counts[class_index] for counts in self.occurrences.values()]
