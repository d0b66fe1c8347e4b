"""Tests for vocabulary fitting, feature extraction and model persistence."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml import classification as mllib
from pyspark.ml.feature import CountVectorizer
from pyspark.sql.functions import array, array_append, col, lit

from moodstream import Cleaner, LinearModel
from moodstream.execution import ScratchTables, create_local_df
from moodstream.models import learners
from moodstream.models.featurisers import FEATURISERS, TextFeaturiser
from moodstream.models.hashing import HashedTfIdf
from moodstream.models.linear import text_margins
from moodstream.models.naive_bayes import NaiveBayes
from moodstream.models.scaling import MinMaxScale
from moodstream.models.vocabulary import (
    EmptyVocabularyError,
    Vocabulary,
    VocabularyRule,
)
from moodstream.models.word_vectors import SkipGram, WordVectors
from moodstream.plans import features
from moodstream.sources.tables import Tables
from tests import brute_force, samples
from tests.samples import collect_sorted_rows

FILM_REVIEWS = [
    (1, 1.0, "good good film"),
    (2, 1.0, "good plot"),
    (3, 0.0, "bad film"),
    (4, 0.0, "bad plot dull dull dull dull"),
]
THREE_TERM_RULE = VocabularyRule(max_terms=3, min_rows=2)


@pytest.fixture
def films(spark, cleaner):
    return samples.table(spark, "labelled_posts", FILM_REVIEWS).withColumn(
        "tokens", cleaner.tokens(col("text"))
    )


def tokenize_corpus(spark, data_dir):
    tables = Tables(spark, data_dir)
    stop_words = tables.cleaner().stop_words
    return {
        row.id: brute_force.tokens(row.text, stop_words)
        for row in tables.read("labelled_posts").collect()
    }


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_vocabulary_applies_min_rows_first_and_breaks_ties_alphabetically(
    films, n_partitions
):
    vocabulary = Vocabulary.fit(films.repartition(n_partitions), THREE_TERM_RULE)
    assert vocabulary == Vocabulary(("good", "bad", "film"), (3, 2, 2), (2, 2, 2))


def test_empty_vocabulary_raises(films):
    with pytest.raises(EmptyVocabularyError, match="5 or more training rows"):
        Vocabulary.fit(films)


def test_loaded_vocabulary_count_rows_match_count_vectors(spark, films, tmp_path):
    Vocabulary.fit(films, THREE_TERM_RULE).save(spark, str(tmp_path / "terms"))
    vocabulary = Vocabulary.load(spark, str(tmp_path / "terms"))
    vectors = {
        row.id: row.features.toArray().tolist()
        for row in vocabulary.vectorize(films).collect()
    }
    assert vectors == {1: [2, 0, 1], 2: [1, 0, 0], 3: [0, 1, 1], 4: [0, 1, 0]}
    expected = [
        (doc_id, index, count)
        for doc_id in vectors
        for index, count in enumerate(vectors[doc_id])
        if count
    ]
    assert collect_sorted_rows(
        vocabulary.count_rows(films, "id"), "id", "term_index", "count"
    ) == sorted(expected)


def test_naive_bayes_matches_mllib(films, cleaner):
    model = NaiveBayes.fit(films, cleaner, THREE_TERM_RULE)
    mllib_model = mllib.NaiveBayes(labelCol="class").fit(
        Vocabulary.fit(films, THREE_TERM_RULE).vectorize(films)
    )
    assert [model.log_prior(label) for label in (0, 1)] == pytest.approx(
        mllib_model.pi.toArray()
    )
    assert np.array(
        [model.log_likelihoods(label) for label in (0, 1)]
    ) == pytest.approx(mllib_model.theta.toArray())
    log_odds = collect_sorted_rows(
        model.log_odds().score(films, "text"), "id", "margin"
    )
    probabilities = [1 / (1 + math.exp(-margin)) for _, margin in log_odds]
    assert probabilities == pytest.approx(
        [0.909713, 0.774194, 0.196721, 0.222222], abs=1e-6
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_hashed_tf_idf_weights_are_computed_per_bucket(spark, request, folder):
    path = request.getfixturevalue(folder)
    corpus = tokenize_corpus(spark, path)
    rows = features.hashed_tf_idf(spark, path).collect()
    assert sorted((row.id, row.term, row.term_count) for row in rows) == sorted(
        (doc_id, *entry)
        for doc_id, tokens in corpus.items()
        for entry in Counter(tokens).items()
    )
    term_to_bucket = {row.term: row.bucket for row in rows}
    bucket_tf = {
        doc_id: Counter(map(term_to_bucket.get, tokens))
        for doc_id, tokens in corpus.items()
    }
    doc_freq = Counter(bucket for buckets in bucket_tf.values() for bucket in buckets)
    assert len(term_to_bucket) < 10_000 or len(doc_freq) >= 1900
    for row in rows:
        assert (
            0 <= row.bucket == term_to_bucket[row.term] < 2000
            and row.bucket_count == bucket_tf[row.id][row.bucket]
        )
        assert math.isclose(
            row.weight,
            row.bucket_count * math.log((len(corpus) + 1) / (doc_freq[row.bucket] + 1)),
        )


def test_scaling_clips_values_outside_fitted_range(spark):
    scaler = MinMaxScale.fit(
        create_local_df(spark, [([1.0, 7.0],), ([3.0, 7.0],)], "v array<double>"), "v"
    )
    unseen_df = create_local_df(
        spark, [([0.0, 9.0],), ([2.0, None],), ([4.0],)], "v array<double>"
    )
    assert [row[0] for row in unseen_df.select(scaler.scale(col("v"))).collect()] == [
        [0.0, 0.5],
        [0.5, None],
        [1.0],
    ]


def neighbour_distance_ratio(vectors, token_lists):
    """Return the mean squared distance of adjacent words divided by that of the same words paired at random."""
    pairs = np.array(
        [
            pair
            for tokens in token_lists
            for pair in zip(tokens, tokens[1:])
            if pair[0] != pair[1]
        ]
    )
    left, right = (np.array([vectors[word] for word in side]) for side in pairs.T)
    permutation = np.random.default_rng(0).permutation(len(pairs))
    random_sq_distances = ((left - right[permutation]) ** 2).sum(axis=1)[
        pairs[:, 0] != pairs[permutation, 1]
    ]
    return ((left - right) ** 2).sum(axis=1).mean() / random_sq_distances.mean()


def test_adjacent_words_have_closer_embeddings_than_random_pairs(spark, data_dir):
    corpus = tokenize_corpus(spark, data_dir)
    rows = features.word2vec(spark, data_dir).collect()
    assert len(rows) == len({row.word for row in rows})
    assert {row.word: row.n_occurrences for row in rows} == Counter(
        word for doc in corpus.values() for word in doc
    )
    assert (
        neighbour_distance_ratio({row.word: row[2:] for row in rows}, corpus.values())
        < 0.9
    )


def test_skip_gram_trains_rare_words_and_is_independent_of_partitioning(spark):
    topics = [["good", "fine", "nice"], ["rain", "wind", "snow"]]
    docs = [*topics * 20, ["once", *topics[0]], ["seldom", *topics[1]], ["alone"], []]
    df = create_local_df(spark, enumerate(docs), "id int, tokens array<string>")
    skip_gram = SkipGram()
    fitted = skip_gram.fit(df.coalesce(1))
    assert collect_sorted_rows(fitted.table) == collect_sorted_rows(
        skip_gram.fit(df.repartition(7)).table
    )

    vector_rows = fitted.table.select(
        "word", "vector", skip_gram.initial_vector(col("word"))
    ).collect()
    assert [word for word, vector, initial in vector_rows if vector == initial] == [
        "alone"
    ]
    vectors = {word: np.array(vector) for word, vector, _ in vector_rows}
    for rare, related, unrelated in (
        ("once", "good", "rain"),
        ("seldom", "rain", "good"),
    ):
        assert np.linalg.norm(vectors[rare] - vectors[related]) < np.linalg.norm(
            vectors[rare] - vectors[unrelated]
        )
    for doc_id, mean in fitted.with_means(df).select("id", "mean").collect():
        assert mean == pytest.approx(
            sum((vectors[word] for word in docs[doc_id]), np.zeros(3))
            / max(len(docs[doc_id]), 1)
        )


@pytest.mark.parametrize("n_dimensions", [1, 3, 8])
def test_one_iteration_updates_each_vector_by_its_mean_gradient(spark, n_dimensions):
    docs = [
        ["good", "film", "good", "plot", "fine"],
        ["bad", "film"],
        ["bad", "film"],
        ["alone"],
        [],
    ]
    skip_gram = SkipGram(n_dimensions, window=2, n_rounds=1)
    vectors_df = skip_gram.fit(
        create_local_df(spark, enumerate(docs), "id int, tokens array<string>")
    ).table
    vector_rows = vectors_df.select(
        "word", "vector", skip_gram.initial_vector(col("word"))
    ).collect()
    initial = {word: np.array(values) for word, _, values in vector_rows}
    word_counts = Counter(sum(docs, []))
    assert initial.keys() == word_counts.keys()

    def pair_grad(word, other, sign):
        return initial[other] / (1 + np.exp(sign * initial[word] @ initial[other]))

    for word, vector, _ in vector_rows:
        windows = (
            doc[max(0, pos - 2) : pos + 3]
            for doc in docs
            for pos, token in enumerate(doc)
            if token == word
        )
        neighbours = [other for window in windows for other in window if other != word]
        noise_grad = sum(
            count / word_counts.total() * pair_grad(word, other, -1)
            for other, count in word_counts.items()
        )
        gradient = sum(pair_grad(word, other, 1) - noise_grad for other in neighbours)
        assert vector == pytest.approx(
            initial[word] + skip_gram.step_size * gradient / (len(neighbours) + 4),
            abs=1e-4,
        )


@pytest.mark.parametrize("max_broadcast_bytes", [1, 1000])
def test_vectors_and_means_are_independent_of_broadcast_limit(
    spark, max_broadcast_bytes
):
    docs = [["good", "film", f"word{i % 40}", f"word{i % 7}"] for i in range(100)]
    df = create_local_df(spark, enumerate([*docs, []]), "id int, tokens array<string>")
    baseline, limited = (
        SkipGram(n_rounds=2, max_broadcast_bytes=n).fit(df)
        for n in (1 << 20, max_broadcast_bytes)
    )
    assert (
        collect_sorted_rows(limited.table) == collect_sorted_rows(baseline.table)
        and limited.table.count() == 42
    )
    unseen_df = df.withColumn("tokens", array_append("tokens", "zebra"))
    assert collect_sorted_rows(limited.with_means(unseen_df)) == collect_sorted_rows(
        baseline.with_means(unseen_df)
    )


def test_word_counts_are_correct_when_local_relation_is_tokenized_during_planning(
    spark, cleaner
):
    texts_df = create_local_df(
        spark, [("The good, good film",), ("the bad plot",)] * 10_000, "text string"
    )
    vectors_df = (
        SkipGram(n_rounds=1)
        .fit(texts_df.select(cleaner.tokens(col("text")).alias("tokens")))
        .table
    )
    counts = dict(vectors_df.select("word", "n_occurrences").collect())
    assert counts == {"good": 20_000, "film": 10_000, "bad": 10_000, "plot": 10_000}


def test_training_shuffles_once_per_iteration_and_never_by_text(spark):
    tokens_df = spark.range(100).select(
        array(col("id").cast("string"), lit("film")).alias("tokens")
    )
    plans = []
    original_call = ScratchTables.__call__

    def capture_plan(scratch_tables, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_call(scratch_tables, df)

    with mock.patch.object(ScratchTables, "__call__", capture_plan):
        assert SkipGram(n_rounds=2).fit(tokens_df).table.count() == 101
    shuffle_keys = sorted(
        re.findall(r"Exchange hashpartitioning\((\w+)", plan) for plan in plans
    )
    assert [len(keys) for keys in shuffle_keys] == [1] * 4 and shuffle_keys[1:] == [
        ["id"],
        ["id"],
        ["word"],
    ]


def test_fit_and_vectorize_computes_mean_vectors_once(films):
    with mock.patch.object(
        WordVectors, "with_means", autospec=True, side_effect=WordVectors.with_means
    ) as means_spy:
        fitted, features_df = FEATURISERS["word2vec"].fit_and_vectorize(films)
    assert (
        means_spy.call_count == 1
        and fitted.scale == FEATURISERS["word2vec"].fit(films).scale
    )
    assert collect_sorted_rows(features_df, "id", "features") == collect_sorted_rows(
        fitted.vectorize(films), "id", "features"
    )


@pytest.mark.parametrize("name", FEATURISERS)
def test_loaded_featuriser_matches_original_on_unseen_rows(
    spark, cleaner, tmp_path, name
):
    fitted = TextFeaturiser.fit(
        name,
        samples.table(spark, "labelled_posts", samples.make_separable_corpus(60)),
        cleaner,
    )
    fitted.save(spark, str(tmp_path))
    unseen_df = create_local_df(
        spark,
        enumerate(["Good, good film", "bad zebra", "zebra", None]),
        "id int, value string",
    )
    before, after = (
        dict(featuriser.vectorize(unseen_df).select("id", "features").collect())
        for featuriser in (fitted, TextFeaturiser.load(spark, str(tmp_path)))
    )
    assert before == after and len(after) == 4 and after[0] != after[1]


def test_hashed_vectors_match_term_row_weights(films):
    tf_idf = HashedTfIdf.fit(films)
    vectors = dict(tf_idf.vectorize(films).select("id", "features").collect())
    rows = collect_sorted_rows(tf_idf.term_rows(films, "id"), "id", "bucket", "weight")
    assert rows == sorted(
        (doc_id, *entry)
        for doc_id, vec in vectors.items()
        for entry in zip(vec.indices, vec.values)
    )


def test_feed_reuses_idf_weights_fitted_on_corpus(spark, awkward_dir):
    corpus = tokenize_corpus(spark, awkward_dir)
    stop_words = Tables(spark, awkward_dir).cleaner().stop_words
    latest_first = collect_sorted_rows(
        Tables(spark, awkward_dir).read("posts"), "post_id", "received_at", "value"
    )[::-1]
    docs = {("corpus", doc_id): tokens for doc_id, tokens in corpus.items()}
    docs |= {
        ("feed", post_id): brute_force.tokens(value, stop_words)
        for post_id, _, value in latest_first
    }
    rows = features.reuse_hashed_featuriser(spark, awkward_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, *entry) for key in docs for entry in Counter(docs[key]).items()
    )

    term_to_bucket = {row.term: row.bucket for row in rows}
    assert set(
        collect_sorted_rows(
            features.hashed_tf_idf(spark, awkward_dir), "term", "bucket"
        )
    ) <= set(term_to_bucket.items())
    doc_freq = Counter(
        bucket
        for tokens in corpus.values()
        for bucket in set(map(term_to_bucket.get, tokens))
    )
    for row in rows:
        bucket_count = list(map(term_to_bucket.get, docs[row.source, row.id])).count(
            row.bucket
        )
        assert row.weight == pytest.approx(
            bucket_count * math.log((len(corpus) + 1) / (doc_freq[row.bucket] + 1))
        )


def test_feed_reuses_word_vectors_and_scaling_fitted_on_corpus(spark, awkward_dir):
    corpus = tokenize_corpus(spark, awkward_dir)
    tables = Tables(spark, awkward_dir)
    result_df = features.reuse_word_vectors(spark, awkward_dir)
    vectors = {
        word: np.array(x)
        for word, *x in collect_sorted_rows(
            result_df.filter("section = 'word'"), "word", "x1", "x2", "x3"
        )
    }
    assert set(vectors) == set().union(*corpus.values())

    def mean_pool(tokens):
        return sum(
            (vectors[word] for word in tokens if word in vectors), np.zeros(3)
        ) / max(len(tokens), 1)

    means = np.array([mean_pool(tokens) for tokens in corpus.values()])
    stop_words = tables.cleaner().stop_words
    embeddings = collect_sorted_rows(
        result_df.filter("section = 'post'"),
        "post_id",
        "received_at",
        "n_known",
        "x1",
        "x2",
        "x3",
    )
    for post, row in zip(
        collect_sorted_rows(tables.read("posts"), "post_id", "received_at", "value"),
        embeddings,
        strict=True,
    ):
        tokens = brute_force.tokens(post[2], stop_words)
        assert row[:3] == (*post[:2], sum(word in vectors for word in tokens))
        assert row[3:] == pytest.approx(
            np.clip(
                (mean_pool(tokens) - means.min(axis=0)) / np.ptp(means, axis=0), 0, 1
            )
        )


def test_post_embeddings_depend_only_on_bag_of_words(spark, awkward_dir):
    corpus = tokenize_corpus(spark, awkward_dir)
    rows = features.post_embeddings(spark, awkward_dir).collect()
    assert {row.id: row.n_tokens for row in rows} == {
        doc_id: len(tokens) for doc_id, tokens in corpus.items()
    }
    means_by_bag = defaultdict(set)
    for row in rows:
        means_by_bag[tuple(sorted(corpus[row.id]))].add(row[2:5])
    assert all(len(means) == 1 for means in means_by_bag.values()) and means_by_bag[
        ()
    ] == {(0.0, 0.0, 0.0)}
    [good], [film], [good_film] = (
        means_by_bag[("good",)],
        means_by_bag[("film",)],
        means_by_bag[("film", "good")],
    )
    assert good != film and good_film == pytest.approx((np.array(good) + film) / 2)
    means = np.array([row[2:5] for row in rows])
    scaled = np.array([row[5:] for row in rows])
    assert scaled == pytest.approx((means - means.min(axis=0)) / np.ptp(means, axis=0))


def test_model_save_round_trips_and_fully_overwrites_previous_model(
    spark, model, model_path
):
    assert LinearModel.load(spark, model_path) == model
    new_model = LinearModel(Cleaner(frozenset(), whole_links=True), {}, 0.1)
    new_model.save(spark, model_path)
    assert LinearModel.load(spark, model_path) == new_model
    assert not any("film" in path.read_text() for path in Path(model_path).iterdir())


def test_failed_save_preserves_previous_model(spark, model, model_path, full_disk):
    with full_disk(), pytest.raises(OSError, match="No space"):
        LinearModel(model.cleaner, {"other": 1.0}, 0.0).save(spark, model_path)
    assert LinearModel.load(spark, model_path) == model


def test_load_rejects_directory_without_model(spark, films, tmp_path):
    films.limit(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="holds no saved model"):
        LinearModel.load(spark, str(tmp_path / "other"))


def test_model_from_pipeline_matches_mllib_scores(spark, cleaner):
    corpus_df = learners.filter_valid_classes(
        samples.table(spark, "labelled_posts", samples.make_separable_corpus())
    )
    tokenized_df = corpus_df.withColumn("tokens", cleaner.tokens(col("text")))
    stages = [
        CountVectorizer(inputCol="tokens", outputCol="features"),
        learners.svm().setLabelCol("class"),
    ]
    pipeline = Pipeline(stages=stages).fit(tokenized_df)
    expected = {
        row.id: row.rawPrediction[1]
        for row in pipeline.transform(tokenized_df).collect()
    }
    scored_df = LinearModel.from_pipeline(pipeline, cleaner).score(corpus_df, "text")
    assert dict(collect_sorted_rows(scored_df, "id", "margin")) == pytest.approx(
        expected, abs=1e-9
    )

    pipeline.stages[0].setBinary(True)
    pipeline.stages[1].setThreshold(0.5)
    with pytest.raises(
        ValueError, match="plain term counts, and its threshold is not 0"
    ):
        LinearModel.from_pipeline(pipeline, cleaner)


def test_text_margins_applies_stop_words_per_model(spark, model):
    keeps_negations = LinearModel(Cleaner(frozenset()), {"not": -4.0, "good": 1.0}, 0.0)
    drops_negations = LinearModel(model.cleaner, keeps_negations.weights, 0.0)
    margins_col = text_margins([keeps_negations, drops_negations], lit("not good"))
    assert spark.range(1).select(margins_col).first()[0] == [-3.0, 1.0]
