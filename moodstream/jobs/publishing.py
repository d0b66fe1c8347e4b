"""Train and publish the model used by the live jobs, and promote candidates that outperform it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodstream.execution import create_local_df
from moodstream.functions.splits import is_training
from moodstream.functions.tokens import Cleaner
from moodstream.jobs import experiments
from moodstream.jobs.audits import filter_binary_labels
from moodstream.models import learners
from moodstream.models.classifier import TextClassifier
from moodstream.models.linear import LinearModel
from moodstream.models.vocabulary import DEFAULT_RULE, VocabularyRule
from moodstream.operators.diagnostics import evaluate_models


def train_and_publish(
    corpus: DataFrame,
    cleaner: Cleaner,
    model_path: str,
    rule: VocabularyRule = DEFAULT_RULE,
) -> LinearModel:
    """Fit the linear SVM on all rows of class 0 or 1 and save it, replacing any existing model.

    Returns the reloaded model, which verifies that the live jobs can read it.
    """
    learners.fit_svm(corpus, cleaner, rule).save(corpus.sparkSession, model_path)
    return LinearModel.load(corpus.sparkSession, model_path)


def import_pipeline(
    spark: SparkSession, pipeline_path: str, model_path: str, cleaner: Cleaner
) -> LinearModel:
    """Publish a saved MLlib pipeline (term counts and a linear SVM) with the cleaner used to train it.

    The pipeline directory is not modified. Returns the reloaded model.
    """
    LinearModel.from_pipeline(PipelineModel.load(pipeline_path), cleaner).save(
        spark, model_path
    )
    return LinearModel.load(spark, model_path)


def publish_candidate_models(
    corpus: DataFrame, cleaner: Cleaner, output_dir: str
) -> dict[str, dict[str, str]]:
    """Save every model that ``compare_models`` ranks and return the paths, keyed by featuriser and learner."""

    def save_model(
        featuriser: str, learner: str, model: TextClassifier, _: DataFrame
    ) -> str:
        model.save(corpus.sparkSession, path := f"{output_dir}/{featuriser}-{learner}")
        return path

    return experiments.map_fitted_models(corpus, cleaner, save_model)


def retrain_with_audit(
    corpus: DataFrame, audit_sheet: DataFrame, model_path: str
) -> DataFrame:
    """Retrain with the manual labels added, and publish only if the result outperforms the model at ``model_path``.

    Both models are evaluated on a fifth of the audited posts, held out from retraining. The split
    is by ``post_id``, so a post's labels never appear in both the training and test sets.
    """
    spark = corpus.sparkSession
    current = LinearModel.load(spark, model_path)
    is_train = is_training(col("id"))
    audited = filter_binary_labels(audit_sheet).select(
        col("post_id").alias("id"), col("hand").alias("class"), "text"
    )
    training = (
        learners.filter_valid_classes(corpus)
        .select("id", "class", "text")
        .unionByName(audited.filter(is_train))
    )
    with learners.count_features(training, current.cleaner) as features:
        candidate = features.fit_svm()
        n_train = features.rows.count()

    (n_test, current_f1), (_, new_f1) = evaluate_models(
        [current, candidate], audited.filter(~is_train)
    )
    promoted = n_test > 0 and new_f1 > current_f1
    if promoted:
        candidate.save(spark, model_path)
    schema = "n_train bigint, n_test bigint, current_f1 double, new_f1 double, promoted boolean"
    return create_local_df(
        spark, [(n_train, n_test, current_f1, new_f1, promoted)], schema
    )
