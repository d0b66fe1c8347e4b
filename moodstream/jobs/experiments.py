"""Model selection and evaluation experiments. All models are fitted on training rows only.

Each experiment takes a corpus with ``id``, ``class`` and ``text``, and skips rows without a valid class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, get, lit, row_number, when

from moodstream.execution import (
    cached,
    collect_bounded,
    create_local_df,
    map_concurrently,
)
from moodstream.functions.lookups import constant_array
from moodstream.functions.splits import fold_number, is_training, split_bucket
from moodstream.functions.tokens import Cleaner
from moodstream.models import learners
from moodstream.models.classifier import TextClassifier
from moodstream.models.featurisers import FEATURISERS, TextFeaturiser
from moodstream.models.learners import (
    THREE_CLASSES,
    count_features,
    filter_valid_classes,
)
from moodstream.models.linear import LinearModel, predict_label
from moodstream.models.naive_bayes import NaiveBayes
from moodstream.models.svm_optimum import fit_to_convergence
from moodstream.models.vocabulary import DEFAULT_RULE, VocabularyRule, term_statistics
from moodstream.operators import metrics
from moodstream.operators.diagnostics import evaluate_models
from moodstream.operators.words import with_words

Result = TypeVar("Result")

PENALTIES = (0.001, 0.01, 0.1, 1.0)
VOCABULARY_SIZES = (100, 500, 2000, 10_000)


def split_corpus(
    corpus: DataFrame, classes: Sequence[float] = learners.TWO_CLASSES
) -> tuple[DataFrame, DataFrame]:
    """Split the corpus roughly 80/20 into training and test sets. Rows with a null id are dropped."""
    labelled = filter_valid_classes(corpus, classes)
    return labelled.filter(is_training(col("id"))), labelled.filter(
        ~is_training(col("id"))
    )


def holdout_report(
    corpus: DataFrame, cleaner: Cleaner, rule: VocabularyRule = DEFAULT_RULE
) -> DataFrame:
    """Fit the linear SVM and report its confusion matrix and weighted metrics on the test set."""
    with cached(corpus.select("id", "class", "text")) as parsed:
        training, test = split_corpus(parsed)
        with count_features(training, cleaner, rule) as features:
            model = features.fit_svm()
            n_train = features.rows.count()
        report = metrics.weighted_scores(
            model.score(test, "text"), "class", "predicted"
        ).select(
            lit(n_train).cast("bigint").alias("n_train"),
            col("n_used").alias("n_test"),
            lit(len(model.weights)).cast("bigint").alias("n_terms"),
            *(
                "tp",
                "fp",
                "fn",
                "tn",
                "weighted_f1",
                "weighted_precision",
                "weighted_recall",
            ),
        )
        return create_local_df(
            corpus.sparkSession, collect_bounded(report, 1, "reports"), report.schema
        )


def svm_predictions(corpus: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return the linear SVM's ``margin`` and prediction for each test row."""
    training, test = split_corpus(corpus)
    return (
        learners.fit_svm(training, cleaner)
        .score(test, "text")
        .select("id", "class", "margin", "predicted")
    )


def three_class_predictions(
    corpus: DataFrame,
    cleaner: Cleaner,
    learner: Classifier,
    max_rows: int | None = None,
) -> DataFrame:
    """Return each test row's class probabilities: ``p0`` (negative), ``p1`` (positive) and ``p2`` (neutral)."""
    training, test = split_corpus(corpus, THREE_CLASSES)
    with count_features(training, cleaner) as features:
        scored = features.class_probabilities(learner, test, THREE_CLASSES, max_rows)
    probabilities = (
        col("probabilities")[index].alias(f"p{index}")
        for index in range(len(THREE_CLASSES))
    )
    return scored.select("id", "class", *probabilities, "predicted")


def naive_bayes_predictions(corpus: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return the three-class naive Bayes prediction and its probability for each test row."""
    training, test = split_corpus(corpus, THREE_CLASSES)
    model = NaiveBayes.fit(training, cleaner, allow_empty=True)
    return model.score(test).select("id", "class", "predicted", "probability")


def fit_converged_svm(corpus: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Fit the SVM to convergence on the whole corpus and return its weights and objective value."""
    with count_features(filter_valid_classes(corpus), cleaner) as features:
        optimum = fit_to_convergence(features)
    terms = optimum.model.terms(corpus.sparkSession)
    return terms.select(
        "term", "weight", "intercept", lit(optimum.objective).alias("objective")
    )


def tune_svm(
    corpus: DataFrame, cleaner: Cleaner, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Tune the penalty on the validation set (buckets 60 to 79); only the best model is evaluated on the test set."""
    spark = corpus.sparkSession
    labelled = filter_valid_classes(corpus)
    bucket = split_bucket(col("id"))
    with count_features(labelled.filter(bucket < 60), cleaner) as features:
        models = map_concurrently(
            spark, lambda penalty: features.fit_svm(learners.svm(penalty)), penalties
        )
        n_train = features.rows.count()

    validation = evaluate_models(models, labelled.filter(bucket.between(60, 79)))
    best_index = max(
        range(len(models)),
        key=lambda index: (validation[index][1] or 0.0, penalties[index]),
    )
    [(_, test_f1)] = evaluate_models(
        [models[best_index]], labelled.filter(bucket >= 80)
    )
    rows = [
        (
            float(penalty),
            n_train,
            n_validation,
            f1,
            index == best_index,
            test_f1 if index == best_index else None,
        )
        for index, (penalty, (n_validation, f1)) in enumerate(
            zip(penalties, validation)
        )
    ]
    schema = "penalty double, n_train bigint, n_validation bigint, validation_f1 double, chosen boolean, test_f1 double"
    return create_local_df(spark, rows, schema)


def tune_vocabulary_size(
    corpus: DataFrame, cleaner: Cleaner, sizes: Sequence[int] = VOCABULARY_SIZES
) -> DataFrame:
    """Return the naive Bayes test F1 for each vocabulary size. Smaller models are truncations of the largest."""
    training, test = split_corpus(corpus)
    largest_model = NaiveBayes.fit(
        training, cleaner, VocabularyRule(max(sizes)), allow_empty=True
    )
    models = [largest_model.with_top_terms(size).log_odds() for size in sizes]
    rows = [
        (size, len(model.weights), f1)
        for size, model, (_, f1) in zip(sizes, models, evaluate_models(models, test))
    ]
    return create_local_df(
        corpus.sparkSession, rows, "max_terms int, n_terms bigint, weighted_f1 double"
    )


def cross_validate_naive_bayes(
    corpus: DataFrame, cleaner: Cleaner, n_folds: int = 5
) -> DataFrame:
    """Return the F1 of each fold, using a vocabulary and a model fitted on the other folds.

    The corpus is cleaned twice regardless of the number of folds: once to compute the per-fold term counts
    that every model is aggregated from, and once to make each row's out-of-fold prediction.
    """
    labelled = filter_valid_classes(corpus).withColumn(
        "fold", fold_number(col("id"), n_folds)
    )
    counts_df = (
        labelled.filter(col("fold").isNotNull()).groupBy("fold", "class").count()
    )
    fold_counts = collect_bounded(counts_df, 2 * n_folds, "cells")
    tokenized = labelled.withColumn("tokens", cleaner.tokens(col("text")))

    def count_training_labels(fold: int) -> Counter:
        return sum(
            (
                Counter({label: n_rows})
                for fold_id, label, n_rows in fold_counts
                if fold_id != fold
            ),
            Counter(),
        )

    with cached(term_statistics(tokenized, "fold", "class")) as statistics:

        def fit_fold(fold: int) -> LinearModel:
            train_stats = statistics.filter(col("fold") != fold)
            return NaiveBayes.from_statistics(
                train_stats, count_training_labels(fold), cleaner, allow_empty=True
            ).log_odds()

        statistics.count()
        models = map_concurrently(
            corpus.sparkSession, fit_fold, range(n_folds), threads=n_folds
        )

    fold = col("fold")
    margin = coalesce(
        *(
            when(fold == index, model.margin(col("words")))
            for index, model in enumerate(models)
        )
    )
    scored = with_words(labelled, cleaner, "text").withColumn(
        "predicted", predict_label(margin)
    )
    scores = metrics.weighted_scores(scored, "class", "predicted", by=["fold"])
    n_train = constant_array(
        (count_training_labels(index).total() for index in range(n_folds)), "bigint"
    )
    return scores.filter(fold.isNotNull()).select(
        "fold",
        get(n_train, fold).alias("n_train"),
        col("n_used").alias("n_test"),
        get(
            constant_array((len(model.weights) for model in models), "bigint"), fold
        ).alias("n_terms"),
        "weighted_f1",
    )


def map_fitted_models(
    corpus: DataFrame,
    cleaner: Cleaner,
    callback: Callable[[str, str, TextClassifier, DataFrame], Result],
    candidates: Mapping[str, Callable[[], Classifier]] = learners.LEARNERS,
    max_forest_rows: int | None = None,
) -> dict[str, dict[str, Result]]:
    """Fit every featuriser/learner pair on the training set and return the result of ``callback`` for each.

    ``callback`` receives both names, the model, and the test set as ``label`` and ``features``. The text is cleaned
    once and each featuriser is fitted once. Word vectors are the slowest, so the other featurisers fit their learners
    sequentially to leave cores free; the word vector learners then run concurrently. A random forest needs a dense
    row of bins for each training row; ``max_forest_rows`` limits that by sampling.
    """
    spark = corpus.sparkSession
    training, test = (
        df.select("id", "class", cleaner.tokens(col("text")).alias("tokens"))
        for df in split_corpus(corpus)
    )
    n_rows = training.count()
    label = learners.to_label_column(col("class"))

    with cached(
        learners.repartition_for_training(training, n_rows)
    ) as tokenized, cached(test) as held_out:
        tokenized.count()

        def run_featuriser(name: str) -> dict[str, Result]:
            fitted, features = FEATURISERS[name].fit_and_vectorize(tokenized)
            featuriser = TextFeaturiser(cleaner, fitted)
            if not fitted.row_by_row:
                features = learners.repartition_for_training(features, n_rows)
            test_features = fitted.vectorize(held_out).select(label, "features")
            with cached(features.select("id", label, "features")) as train_df, cached(
                test_features
            ):

                def run_learner(learner: str) -> Result:
                    sampled = learners.sample_rows(
                        train_df,
                        max_forest_rows if learner == "random_forest" else None,
                    )
                    model = TextClassifier(
                        featuriser, candidates[learner]().fit(sampled)
                    )
                    return callback(name, learner, model, test_features)

                threads = 1 if fitted.row_by_row else max(1, len(candidates))
                return dict(
                    zip(
                        candidates,
                        map_concurrently(spark, run_learner, candidates, threads),
                    )
                )

        return dict(
            zip(FEATURISERS, map_concurrently(spark, run_featuriser, FEATURISERS))
        )


def compare_models(
    corpus: DataFrame, cleaner: Cleaner, max_forest_rows: int | None = None
) -> DataFrame:
    """Rank every featuriser/learner pair by weighted F1 on the same train/test split.

    ``baseline_f1`` is the score of always predicting the majority training class; a pair that does not
    exceed it has learned nothing.
    """
    spark = corpus.sparkSession
    counts_df = (
        filter_valid_classes(corpus).groupBy(is_training(col("id")), "class").count()
    )
    counts = collect_bounded(counts_df, 3 * len(learners.TWO_CLASSES), "cells")
    train_counts, test_counts = (
        Counter(
            {label: n_rows for is_train, label, n_rows in counts if is_train is split}
        )
        for split in (True, False)
    )
    results = map_fitted_models(
        corpus, cleaner, _collect_confusion_cells, max_forest_rows=max_forest_rows
    )
    cells = [
        cell
        for by_learner in results.values()
        for model_cells in by_learner.values()
        for cell in model_cells
    ]

    majority = 1.0 if train_counts[1] > train_counts[0] else 0.0
    baseline = _score_confusion_cells(
        spark,
        [("", "", label, majority, n_rows) for label, n_rows in test_counts.items()],
    )
    placeholders = [
        (featuriser, learner, None, None, 0)
        for featuriser in results
        for learner in results[featuriser]
    ]
    rank_window = Window.orderBy(desc("weighted_f1"), "featuriser", "learner")
    return _score_confusion_cells(spark, cells + placeholders).select(
        "featuriser",
        "learner",
        lit(train_counts.total()).cast("bigint").alias("n_train"),
        col("n_used").alias("n_test"),
        "weighted_f1",
        baseline.select("weighted_f1").scalar().alias("baseline_f1"),
        row_number().over(rank_window).alias("rank"),
    )


def _collect_confusion_cells(
    featuriser: str, learner: str, model: TextClassifier, test: DataFrame
) -> list[tuple]:
    cells = metrics.confusion_counts(
        model.learned.transform(test), "label", "prediction"
    )
    return [(featuriser, learner, *cell) for cell in collect_bounded(cells, 4, "cells")]


def _score_confusion_cells(spark: SparkSession, cells: list[tuple]) -> DataFrame:
    schema = "featuriser string, learner string, truth double, predicted double, n_rows bigint"
    cells_df = create_local_df(spark, cells, schema).coalesce(
        1
    )  # Only a few rows per pair, so avoid a shuffle
    return metrics.weighted_scores(
        cells_df, "truth", "predicted", by=["featuriser", "learner"], weight="n_rows"
    )
