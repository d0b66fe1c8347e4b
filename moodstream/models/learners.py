"""Factories for the four MLlib classifiers with project defaults, and helpers to train them on tokenised text."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import (
    Classifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, get, lit, pmod, xxhash64

from moodstream.execution import cached, collect_bounded
from moodstream.functions.arrays import index_of_max
from moodstream.functions.lookups import constant_array
from moodstream.functions.splits import SEED
from moodstream.functions.tokens import Cleaner
from moodstream.models.linear import LinearModel
from moodstream.models.vocabulary import DEFAULT_RULE, Vocabulary, VocabularyRule

TWO_CLASSES = (0.0, 1.0)
THREE_CLASSES = (0.0, 1.0, 2.0)
SVM_PENALTY = 0.1
SVM_ITERATIONS = 10
_ROWS_PER_TASK = 100_000


def svm(
    penalty: float = SVM_PENALTY, max_iterations: int = SVM_ITERATIONS
) -> LinearSVC:
    """Create a linear SVM with hinge loss and an L2 penalty on standardised features."""
    return LinearSVC(regParam=penalty, maxIter=max_iterations)


def random_forest(
    n_trees: int = 100, max_depth: int = 5, seed: int = SEED
) -> RandomForestClassifier:
    """Create a random forest with bootstrapping, Gini impurity and sqrt(n_features) candidates per split."""
    return RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=seed
    )


def logistic(
    penalty: float = 0.2, l1_share: float = 0.8, max_iterations: int = 100
) -> LogisticRegression:
    """Create a multinomial logistic regression with an elastic-net penalty on standardised features."""
    return LogisticRegression(
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
        family="multinomial",
    )


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Create a multinomial naive Bayes classifier for non-negative features."""
    return NaiveBayes(smoothing=smoothing)


LEARNERS = {
    "svm": svm,
    "random_forest": random_forest,
    "logistic": logistic,
    "naive_bayes": naive_bayes,
}


def filter_valid_classes(
    corpus: DataFrame, classes: Sequence[float] = TWO_CLASSES
) -> DataFrame:
    """Keep rows whose ``class`` is in ``classes``, dropping null and unexpected labels."""
    return corpus.filter(col("class").isin(*classes))


def to_label_column(class_index: Column, n_classes: int = 2) -> Column:
    """Build MLlib's ``label`` column. The class-count metadata avoids a scan and allows a class to be absent."""
    return class_index.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


def repartition_for_training(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort deterministically by a hash of ``id``, ``class`` and ``tokens``.

    MLlib's random forest samples per partition, so the partitioning must be fixed to get the same model regardless
    of input file layout and core count. Each partition adds overhead to every iteration, so the count is kept low.
    """
    n_partitions = max(
        1, math.ceil(math.sqrt(n_rows / 2000)), math.ceil(n_rows / _ROWS_PER_TASK)
    )
    row_hash = xxhash64("id", "class", "tokens")
    return df.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash)


def sample_rows(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Sample about ``max_rows`` rows by hashing ``id``, or return all rows if ``max_rows`` is None."""
    if max_rows is None:
        return df
    return df.filter(
        pmod(xxhash64("id", lit(SEED)), lit(max(1, df.count()))) < max_rows
    )


@dataclass(frozen=True)
class CountFeatures:
    """Training rows (``id``, ``class``, ``tokens``, term-count ``features``) and the vocabulary fitted on them."""

    cleaner: Cleaner
    vocabulary: Vocabulary
    rows: DataFrame

    def fit_svm(self, learner: LinearSVC | None = None) -> LinearModel:
        model = (learner or svm()).fit(
            self.rows.select(to_label_column(col("class")), "features")
        )
        return LinearModel.fitted(
            self.cleaner, self.vocabulary.terms, model.coefficients, model.intercept
        )

    def class_probabilities(
        self,
        learner: Classifier,
        df: DataFrame,
        classes: Sequence[float],
        max_rows: int | None = None,
    ) -> DataFrame:
        """Fit ``learner``, then add ``probabilities`` and ``predicted`` (the most probable class) to ``df``.

        Probabilities are in the order of ``classes``; a class with no training rows gets 0. If ``max_rows`` is
        set, training uses a sample of about that size, which bounds the cost of a random forest.
        """
        label_rows = collect_bounded(
            self.rows.select("class").distinct(), len(classes), "classes"
        )
        train_classes = sorted(row["class"] for row in label_rows)
        if len(train_classes) == 1:
            scored_df = df.withColumn("trained", array(lit(1.0)))
        else:
            label = to_label_column(
                array_position(constant_array(train_classes, "double"), col("class"))
                - 1,
                len(train_classes),
            )
            model = learner.fit(
                sample_rows(self.rows, max_rows).select(label, "features")
            )
            features_df = self.vocabulary.vectorize(
                df.withColumn("tokens", self.cleaner.tokens(col("text")))
            )
            scored_df = model.transform(features_df).withColumn(
                "trained", vector_to_array(col("probability"))
            )
        class_probs = (
            (
                col("trained")[train_classes.index(label)]
                if label in train_classes
                else lit(0.0)
            )
            for label in classes
        )
        predicted = get(
            constant_array(classes, "double"), index_of_max(col("probabilities"))
        )
        probabilities_df = scored_df.select(
            *df.columns, array(*class_probs).alias("probabilities")
        )
        return probabilities_df.withColumn("predicted", predicted)


@contextmanager
def count_features(
    training: DataFrame, cleaner: Cleaner, rule: VocabularyRule = DEFAULT_RULE
) -> Iterator[CountFeatures]:
    """Tokenise ``text`` once and yield count features, keeping the tokens cached until the context exits."""
    tokenized_df = training.select(
        "id", "class", cleaner.tokens(col("text")).alias("tokens")
    )
    with cached(repartition_for_training(tokenized_df, training.count())) as cached_df:
        vocabulary = Vocabulary.fit(cached_df, rule)
        yield CountFeatures(cleaner, vocabulary, vocabulary.vectorize(cached_df))


def fit_svm(
    training: DataFrame,
    cleaner: Cleaner,
    rule: VocabularyRule = DEFAULT_RULE,
    learner: LinearSVC | None = None,
) -> LinearModel:
    """Fit a vocabulary and a linear SVM on the rows labelled 0 or 1."""
    with count_features(filter_valid_classes(training), cleaner, rule) as features:
        return features.fit_svm(learner)
