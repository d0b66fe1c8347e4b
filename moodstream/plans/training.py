"""Fitting, tuning and comparing sentiment classifiers on the labelled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.functions.tokens import Cleaner
from moodstream.jobs import experiments, publishing
from moodstream.models import learners
from moodstream.models.naive_bayes import NaiveBayes
from moodstream.session import create_scratch_dir
from moodstream.sources.tables import Tables


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM and return the margin and prediction for each held-out post."""
    return experiments.svm_predictions(*_load_corpus_and_cleaner(spark, data_dir))


def train_svm_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVM's weights and objective at convergence. The live model stops after ten iterations."""
    return experiments.fit_converged_svm(*_load_corpus_and_cleaner(spark, data_dir))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-class random forest and return class probabilities for each held-out post."""
    return experiments.three_class_predictions(
        *_load_corpus_and_cleaner(spark, data_dir), learners.random_forest()
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three-class elastic-net logistic regression and return class probabilities for each held-out post."""
    return experiments.three_class_predictions(
        *_load_corpus_and_cleaner(spark, data_dir), learners.logistic()
    )


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three-class naive Bayes on the full corpus and return its parameters."""
    corpus, cleaner = _load_corpus_and_cleaner(spark, data_dir)
    return NaiveBayes.fit(
        learners.filter_valid_classes(corpus, learners.THREE_CLASSES), cleaner
    ).parameters(spark)


def naive_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes prediction and its probability for each held-out post."""
    return experiments.naive_bayes_predictions(
        *_load_corpus_and_cleaner(spark, data_dir)
    )


def cross_validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return per-fold F1 to show sensitivity to the split."""
    return experiments.cross_validate_naive_bayes(
        *_load_corpus_and_cleaner(spark, data_dir)
    )


def tune_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out F1 across four vocabulary sizes to validate the choice of 2000 terms."""
    return experiments.tune_vocabulary_size(*_load_corpus_and_cleaner(spark, data_dir))


def tune_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation F1 for four SVM regularisation strengths, and test F1 for the best one."""
    return experiments.tune_svm(*_load_corpus_and_cleaner(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all twelve combinations of three featurisers and four learners by held-out F1."""
    return experiments.compare_models(*_load_corpus_and_cleaner(spark, data_dir))


def retrain_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with manual labels, replace a copy of the current model if outperformed, and report the outcome."""
    tables = Tables(spark, data_dir)
    model_path = f"{create_scratch_dir(spark, 'retrain')}/model"
    tables.current_model().save(spark, model_path)
    return publishing.retrain_with_audit(
        tables.corpus(), tables.audit_sheet(), model_path
    )


def _load_corpus_and_cleaner(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Cleaner]:
    tables = Tables(spark, data_dir)
    return tables.corpus(), tables.cleaner()
