"""Tests for learners with no closed-form solution, validated with holdout metrics and independent solvers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, desc, lit

from moodstream import LinearModel
from moodstream.jobs import experiments, publishing
from moodstream.models import learners
from moodstream.models.featurisers import FEATURISERS
from moodstream.models.svm_optimum import fit_to_convergence
from moodstream.models.vocabulary import EmptyVocabularyError, Vocabulary
from moodstream.plans import live, training
from moodstream.sources.tables import Tables
from tests import brute_force, samples


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, data_dir)


@pytest.fixture
def separable(spark):
    return samples.table(spark, "labelled_posts", samples.make_separable_corpus())


def build_counts_and_labels(rows, cleaner, terms):
    rows = rows.orderBy("id").collect()
    tokens = [brute_force.tokens(row.text, cleaner.stop_words) for row in rows]
    return brute_force.count_matrix(tokens, terms), np.array(
        [row["class"] for row in rows]
    )


def test_holdout_report_matches_predictions(tables):
    report = experiments.holdout_report(tables.corpus(), tables.cleaner()).first()
    rows = training.train_svm(tables.spark, tables.data_dir).collect()
    pairs = [(row["class"], row.predicted) for row in rows]
    assert all(row.predicted == (row.margin > 0) for row in rows)
    assert (
        report.n_train + report.n_test
        == learners.filter_valid_classes(tables.corpus()).count()
    )
    assert (report.tp, report.fp, report.fn, report.tn) == tuple(
        map(pairs.count, [(1, 1), (0, 1), (1, 0), (0, 0)])
    )
    assert (
        report.weighted_f1 == pytest.approx(brute_force.weighted_f1(pairs))
        and report.weighted_f1 >= 0.72
    )


def test_holdout_rows_do_not_leak_into_vocabulary(spark, separable, cleaner):
    train_df, test_df = experiments.split_corpus(separable)
    leaky_df = train_df.union(test_df.withColumn("text", concat("text", lit(" leak"))))
    assert experiments.holdout_report(leaky_df, cleaner).select(
        "n_terms", "weighted_f1"
    ).first() == (5, 1.0)


def test_empty_vocabulary_raises_and_preserves_published_model(
    spark, cleaner, model, model_path
):
    with pytest.raises(EmptyVocabularyError):
        publishing.train_and_publish(
            samples.table(spark, "labelled_posts", [(1, 1.0, "good")]),
            cleaner,
            model_path,
        )
    assert LinearModel.load(spark, model_path) == model


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_svm_trained_on_single_class_predicts_that_class(separable, cleaner, label):
    corpus = separable.filter(col("class") == label)
    assert {
        row.predicted
        for row in learners.fit_svm(corpus, cleaner).score(corpus, "text").collect()
    } == {label}
    assert experiments.fit_converged_svm(corpus, cleaner).select(
        "weight", "objective"
    ).distinct().collect() == [(0.0, 0.0)]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_converged_svm_objective_is_within_one_percent_of_minimum(
    spark, request, folder
):
    tables = Tables(spark, request.getfixturevalue(folder))
    rows = training.train_svm_converged(spark, tables.data_dir).collect()
    terms = [row.term for row in rows]
    counts, labels = build_counts_and_labels(
        learners.filter_valid_classes(tables.corpus()), tables.cleaner(), terms
    )
    weights = np.array([row.weight for row in rows])
    hinge_loss = np.maximum(
        0, 1 - (2 * labels - 1) * (counts @ weights + rows[0].intercept)
    )
    objective = (
        hinge_loss.mean() + 0.05 * ((weights * counts.std(axis=0, ddof=1)) ** 2).sum()
    )
    assert rows[0].objective == pytest.approx(objective)
    assert (
        1
        <= objective
        / brute_force.svm_lower_bound(counts, labels, penalty=0.1, n_steps=600)
        <= 1.01
    )


def test_constant_count_term_has_zero_weight(separable, cleaner):
    corpus = learners.filter_valid_classes(separable).withColumn(
        "text", concat("text", lit(" always"))
    )
    with learners.count_features(corpus, cleaner) as features:
        optimum = fit_to_convergence(features)
    assert (
        optimum.model.weights["always"] == 0
        and optimum.model.weights["bad"] < 0 < optimum.model.weights["good"]
    )
    assert optimum.lower_bound <= optimum.objective <= 1.01 * optimum.lower_bound


def test_logistic_probabilities_match_reference_solver(tables):
    train_df, test_df = experiments.split_corpus(
        tables.corpus(), learners.THREE_CLASSES
    )
    cleaner = tables.cleaner()
    terms = Vocabulary.fit(
        train_df.withColumn("tokens", cleaner.tokens(col("text")))
    ).terms
    predict = brute_force.softmax_fit(
        *build_counts_and_labels(train_df, cleaner, terms), l1=0.16, l2=0.02
    )
    rows = (
        training.train_logistic(tables.spark, tables.data_dir).orderBy("id").collect()
    )
    probabilities = np.array([row[2:5] for row in rows])
    assert probabilities == pytest.approx(
        predict(build_counts_and_labels(test_df, cleaner, terms)[0]), rel=0.005
    )
    assert [row.predicted for row in rows] == probabilities.argmax(axis=1).tolist()


def test_random_forest_separates_positive_class(tables):
    rows = training.train_random_forest(tables.spark, tables.data_dir).collect()
    probabilities = np.array([row[2:5] for row in rows])
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert [row.predicted for row in rows] == probabilities.argmax(axis=1).tolist()
    positive_scores, other_scores = (
        [row.p1 for row in rows if (row["class"] == 1) == is_positive]
        for is_positive in (True, False)
    )
    assert brute_force.roc_auc(positive_scores, other_scores) >= 0.75


def test_random_forest_is_independent_of_partitioning(tables):
    corpus = tables.read("labelled_posts")
    cleaner = tables.cleaner()
    coalesced_predictions, repartitioned_predictions = (
        samples.collect_sorted_rows(
            experiments.three_class_predictions(
                df, cleaner, learners.random_forest(n_trees=10)
            )
        )
        for df in (corpus.coalesce(1), corpus.repartition(13))
    )
    assert coalesced_predictions == repartitioned_predictions


def test_training_row_limit_samples_deterministically(spark):
    df = spark.range(5000)
    sampled = samples.collect_sorted_rows(learners.sample_rows(df, 500))
    assert 400 < len(sampled) < 600 and sampled == samples.collect_sorted_rows(
        learners.sample_rows(df.repartition(3), 500)
    )
    assert (
        learners.sample_rows(df, 5000).count()
        == learners.sample_rows(df, None).count()
        == 5000
    )


@pytest.mark.parametrize("learner", [learners.logistic, learners.random_forest])
@pytest.mark.parametrize("classes", [(0.0, 2.0), (2.0,)])
def test_unseen_classes_have_zero_probability(separable, cleaner, learner, classes):
    rows = experiments.three_class_predictions(
        learners.filter_valid_classes(separable, classes), cleaner, learner()
    ).collect()
    assert rows and all(row.p1 == 0 and row.predicted == row["class"] for row in rows)


def test_tuning_evaluates_only_best_model_on_test_set(tables):
    rows = training.tune_svm(tables.spark, tables.data_dir).collect()
    best = max(rows, key=lambda row: (row.validation_f1, row.penalty))
    assert [row.penalty for row in rows] == [
        0.001,
        0.01,
        0.1,
        1.0,
    ] and best.test_f1 >= 0.7
    assert all(row.chosen == (row == best) == (row.test_f1 is not None) for row in rows)


def test_tuning_breaks_ties_by_larger_penalty(separable, cleaner):
    assert [
        row.chosen
        for row in experiments.tune_svm(separable, cleaner, (0.1, 0.01)).collect()
    ] == [True, False]


def test_all_featuriser_learner_pairs_are_ranked_on_same_split(tables):
    rows = (
        training.compare_models(tables.spark, tables.data_dir).orderBy("rank").collect()
    )
    assert [row.rank for row in rows] == list(range(1, 13))
    assert rows == sorted(
        rows, key=lambda row: (-row.weighted_f1, row.featuriser, row.learner)
    )
    scores = {(row.featuriser, row.learner): row.weighted_f1 for row in rows}
    assert (
        len(scores) == 12
        and min(scores["counts", "svm"], scores["counts", "naive_bayes"]) >= 0.72
    )

    train_df, test_df = experiments.split_corpus(tables.corpus())
    majority_class = (
        train_df.groupBy("class").count().orderBy(desc("count")).first()["class"]
    )
    baseline = brute_force.weighted_f1(
        (row["class"], majority_class) for row in test_df.collect()
    )
    assert {(row.n_train, row.n_test) for row in rows} == {
        (train_df.count(), test_df.count())
    }
    assert [row.baseline_f1 for row in rows] == pytest.approx([baseline] * 12)


def test_retraining_promotes_model_only_if_f1_improves(
    spark, separable, cleaner, model_path
):
    audit_rows = [
        (post_id, text, None, label)
        for post_id, label, text in samples.make_separable_corpus(100)
    ]
    audit_df = samples.table(spark, "audit_sheet", audit_rows)
    LinearModel(cleaner, {"good": -1.0, "bad": 1.0}, 0.0).save(spark, model_path)
    report = publishing.retrain_with_audit(separable, audit_df, model_path).first()
    promoted_model = LinearModel.load(spark, model_path)
    assert (report.current_f1, report.new_f1, report.promoted) == (
        0.0,
        1.0,
        True,
    ) and promoted_model.weights["good"] > 0
    n_valid = (
        learners.filter_valid_classes(separable).count()
        + audit_df.filter("hand in (0, 1)").count()
    )
    assert report.n_train + report.n_test == n_valid

    assert (
        not publishing.retrain_with_audit(separable.limit(150), audit_df, model_path)
        .first()
        .promoted
    )
    assert LinearModel.load(spark, model_path) == promoted_model


def test_retraining_on_stored_tables(tables):
    report = training.retrain_with_audit(tables.spark, tables.data_dir).first()
    assert report.new_f1 >= 0.65 and report.promoted == (
        report.new_f1 > report.current_f1
    )


def test_newly_trained_model_scores_stream(tables):
    rows = live.train_then_serve(tables.spark, tables.data_dir).collect()
    stop_words = tables.cleaner().stop_words
    predictions_by_post = defaultdict(list)
    posts = tables.posts().collect()
    expected = [
        (row.post_id, row.received_at)
        for row in posts
        if brute_force.tokens(row.value, stop_words)
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        predictions_by_post[row.post_id].append(row.predicted)
    labels = tables.audit_sheet().filter("hand in (0, 1)").collect()
    assert (
        np.mean(
            [
                prediction == row.hand
                for row in labels
                for prediction in predictions_by_post[row.post_id]
            ]
        )
        >= 0.7
    )


@pytest.fixture(scope="module")
def bucketed_corpus(tables):
    """Return ``(bucket, class, tokens)`` for each row of class 0 or 1."""
    stop_words = tables.cleaner().stop_words
    rows = learners.filter_valid_classes(tables.corpus()).collect()
    return [
        (
            brute_force.bucket(row.id),
            row["class"],
            brute_force.tokens(row.text, stop_words),
        )
        for row in rows
    ]


def compute_naive_bayes_report(corpus, test_buckets, max_terms=2000):
    """Return ``(n_train, n_test, n_terms, weighted_f1)`` for naive Bayes with ``test_buckets`` held out."""
    train_rows, test_rows = (
        [row[1:] for row in corpus if (row[0] in test_buckets) == is_test]
        for is_test in (False, True)
    )
    terms, predict = brute_force.naive_bayes(train_rows, max_terms)
    f1 = brute_force.weighted_f1(
        (label, predict(tokens)) for label, tokens in test_rows
    )
    return len(train_rows), len(test_rows), len(terms), pytest.approx(f1)


def test_cross_validation_scores_each_fold_with_model_trained_on_other_folds(
    tables, bucketed_corpus
):
    expected = [
        (
            fold,
            *compute_naive_bayes_report(
                bucketed_corpus, range(20 * fold, 20 * fold + 20)
            ),
        )
        for fold in range(5)
    ]
    assert (
        samples.collect_sorted_rows(
            training.cross_validate_naive_bayes(tables.spark, tables.data_dir)
        )
        == expected
    )


def test_vocabulary_size_tuning_matches_independent_fits(tables, bucketed_corpus):
    sizes = experiments.VOCABULARY_SIZES
    expected = [
        (size, *compute_naive_bayes_report(bucketed_corpus, range(80, 100), size)[2:])
        for size in sizes
    ]
    assert (
        samples.collect_sorted_rows(
            training.tune_vocabulary_size(tables.spark, tables.data_dir)
        )
        == expected
    )


def test_all_featuriser_learner_pairs_score_stream(tables, bucketed_corpus):
    predictions = defaultdict(dict)
    stop_words = tables.cleaner().stop_words
    posts = tables.posts().collect()
    tokenized_posts = [
        (row.post_id, row.received_at, brute_force.tokens(row.value, stop_words))
        for row in posts
    ]
    tokens_by_key = {
        (post_id, received_at): tuple(tokens)
        for post_id, received_at, tokens in tokenized_posts
        if tokens
    }
    rows = live.serve_compared_models(tables.spark, tables.data_dir).collect()
    expected = [
        (post_id, received_at, name)
        for post_id, received_at, tokens in tokenized_posts
        if tokens
        for name in FEATURISERS
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        assert (
            set(row[3:]) <= {0.0, 1.0}
            and predictions[row.featuriser].setdefault(tokens_by_key[row[:2]], row)[3:]
            == row[3:]
        )

    _, predict = brute_force.naive_bayes(
        [row[1:] for row in bucketed_corpus if row[0] < 80]
    )
    assert all(
        row.naive_bayes == predict(tokens)
        for tokens, row in predictions["counts"].items()
    )
    hand_labels = dict(
        tables.audit_sheet()
        .filter("hand in (0, 1)")
        .select("post_id", "hand")
        .collect()
    )
    for name, min_accuracy in (("counts", 0.7), ("hashed_tf_idf", 0.58)):
        audited = [
            row for row in rows if row.featuriser == name and row.post_id in hand_labels
        ]
        for learner in ("svm", "naive_bayes"):
            assert (
                np.mean([row[learner] == hand_labels[row.post_id] for row in audited])
                >= min_accuracy
            )
