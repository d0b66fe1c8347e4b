from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodstream.execution import create_local_df
from moodstream.llm import queries
from moodstream.llm.batches import raw_bytes
from moodstream.llm.language_id import LanguageModel
from moodstream.llm.piece_lattice import Lattice, PieceVocabulary
from moodstream.llm.tokenizer_files import tokenizer_path
from tests.llm import made_up

TINY_VOCABULARY = PieceVocabulary(
    piece.encode()
    for piece in ("ab", "ba", " a", "aba", " ab", "bbbb", "é", "aé", "a b", "")
)
# Synthetic texts in two artificial languages.
TRAINING_ROWS = [
    ("x", "abab aba\tAB"),
    ("x", "aé ab"),
    ("x", "aé ab"),
    ("y", "bbbbb ba"),
    ("y", "É"),
]
INVALID_ROWS = [("z", None), (None, "a")]


def make_labelled_df(spark, rows):
    return made_up.with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string").repartition(3)
    )


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


def weighted_segmentations(text, probabilities):
    """Return every segmentation of the whole text (not of each word) with its probability."""
    encoded = "".join(f" {word}" for word in text.lower().split()).encode()
    return [
        (pieces, math.prod(probabilities[pieces])) for pieces in segmentations(encoded)
    ]


@pytest.fixture(scope="module")
def tiny_model(spark):
    return LanguageModel.fit(
        make_labelled_df(spark, TRAINING_ROWS + INVALID_ROWS),
        TINY_VOCABULARY,
        n_rounds=2,
        smoothing=0.1,
    )


def test_training_matches_brute_force_expectation_maximisation(tiny_model):
    assert tiny_model.languages == ("x", "y") and np.exp(
        tiny_model.log_priors
    ) == pytest.approx([0.7, 0.3])
    for language, fitted_log_probs in zip(
        tiny_model.languages, tiny_model.log_probabilities
    ):
        probabilities = np.full(
            len(TINY_VOCABULARY.pieces), 1 / len(TINY_VOCABULARY.pieces)
        )
        for _ in range(2):
            expected_counts = np.zeros(len(TINY_VOCABULARY.pieces))
            for paths in (
                weighted_segmentations(text, probabilities)
                for lang, text in TRAINING_ROWS
                if lang == language
            ):
                total = sum(weight for _, weight in paths)
                for pieces, weight in paths:
                    np.add.at(expected_counts, pieces, weight / total)
            probabilities = 0.9 * expected_counts / expected_counts.sum() + 0.1 / len(
                expected_counts
            )
        assert fitted_log_probs == pytest.approx(np.log(probabilities), abs=1e-4)


def test_scores_sum_over_all_segmentations(spark, tiny_model):
    texts = ["ababa", "b a", "Bbbbbb aé", "漢", "ba ab ba"]
    probs_by_language = np.exp(tiny_model.log_probabilities.astype(float))
    likelihoods = np.array(
        [
            [sum(p for _, p in weighted_segmentations(text, probs)) for text in texts]
            for probs in probs_by_language
        ]
    )
    assert tiny_model.log_likelihoods(pa.array(texts)) == pytest.approx(
        np.log(likelihoods), rel=1e-5
    )
    joint_probs = likelihoods * [[0.7], [0.3]]
    assert sorted(
        tiny_model.predict(
            made_up.make_documents_df(spark, list(enumerate(texts)))
        ).collect()
    ) == [
        (
            doc_id,
            "xy"[probs.argmax()],
            pytest.approx(probs.max() / probs.sum(), rel=1e-4),
        )
        for doc_id, probs in enumerate(joint_probs.T)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abcé", min_size=1, max_size=7), min_size=1, max_size=4),
    st.integers(0, 99),
)
def test_lattice_likelihoods_and_expected_counts_match_brute_force(words, seed):
    probabilities = np.random.default_rng(seed).uniform(
        0.01, 1, len(TINY_VOCABULARY.pieces)
    )
    counts = np.arange(len(words)) + 1
    lattice = Lattice(
        TINY_VOCABULARY, *raw_bytes(pa.array([f" {word}" for word in words]))
    )
    weights = np.log(probabilities)[lattice.pieces]
    likelihoods = []
    expected_counts = np.zeros(len(TINY_VOCABULARY.pieces))
    for word, count in zip(words, counts):
        paths = weighted_segmentations(word, probabilities)
        likelihoods.append(sum(probability for _, probability in paths))
        for pieces, probability in paths:
            np.add.at(expected_counts, pieces, count * probability / likelihoods[-1])
    assert lattice.log_likelihoods(weights) == pytest.approx(
        np.log(likelihoods), abs=1e-9
    )
    assert np.bincount(
        lattice.pieces, lattice.expected_uses(weights, counts), len(expected_counts)
    ) == pytest.approx(expected_counts)


def test_lattice_steps_are_bounded_for_long_text_without_spaces():
    vocabulary = PieceVocabulary.from_ranks(tokenizer_path(queries.LANGUAGE_VOCABULARY))
    # A synthetic Chinese sentence, repeated many times.
    lattice = Lattice(
        vocabulary, *raw_bytes(pa.array([" " + "狗在睡觉，猫不在家里。" * 10_000]))
    )
    assert lattice.n_steps < 100


def test_predict_handles_edge_case_and_very_long_texts(spark, tiny_model):
    rows = [
        *made_up.make_edge_case_rows(1),
        (20, "12 + 3 ½ 😀"),
        (21, "aé" * 20_000),
        (22, "ab " * 1000 + "bbbb " * 200_000),
    ]
    predictions = tiny_model.predict(made_up.make_documents_df(spark, rows)).collect()
    assert (
        Counter(row.doc_id for row in predictions)
        == Counter(doc_id for doc_id, _ in rows)
        and len(set(predictions)) == len(rows) - 1
    )
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    } == dict.fromkeys((1, 2, 3, 20), 0)
    assert all(0.5 <= row.score <= 1 for row in predictions if row.lang_pred != "und")
    assert {(21, "x", 1.0), (22, "y", 1.0)} <= set(predictions)


def test_language_ties_are_broken_alphabetically(spark):
    model = LanguageModel.fit(
        make_labelled_df(spark, [("q", "ab"), ("p", "ab")]), TINY_VOCABULARY, n_rounds=1
    )
    assert model.predict(made_up.make_documents_df(spark, [(1, "ab")])).collect() == [
        (1, "p", 0.5)
    ]


def test_empty_tables(spark, tiny_model):
    assert tiny_model.predict(made_up.make_documents_df(spark, [])).collect() == []
    assert tiny_model.predict(
        made_up.make_documents_df(spark, [(1, None)])
    ).collect() == [(1, "und", 0.0)]
    untrained = LanguageModel.fit(make_labelled_df(spark, []), TINY_VOCABULARY)
    assert untrained.predict(
        made_up.make_documents_df(spark, [(1, "ab")])
    ).collect() == [(1, "und", 0.0)]


def test_saved_model_distinguishes_scripts_and_related_languages(spark, tmp_path):
    # Synthetic (training, test) sentence pairs.
    sentences = {
        "de": (
            "der Hund schläft und die Katze ist nicht im Haus",
            "die Katzen schlafen nicht",
        ),
        "en": (
            "the dog is sleeping and the cat is not in the house",
            "the cats are not sleeping",
        ),
        "ru": ("собака спит, а кошки нет дома", "Кошка не спит"),
        "zh": ("狗在睡觉，猫不在家里。", "猫在家睡觉"),
    }
    vocabulary = PieceVocabulary.from_ranks(tokenizer_path(queries.LANGUAGE_VOCABULARY))
    model = LanguageModel.fit(
        make_labelled_df(spark, [(lang, pair[0]) for lang, pair in sentences.items()]),
        vocabulary,
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.log_probabilities, model.log_probabilities)
    predictions_df = loaded.predict(
        made_up.make_documents_df(
            spark, [(doc_id, pair[1]) for doc_id, pair in enumerate(sentences.values())]
        )
    )
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == list(
        sentences
    )


def test_identifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    held_out = {
        row.doc_id: row.lang
        for row in docs
        if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        (doc_id, text, "secret" if doc_id in held_out else lang, *rest)
        for doc_id, text, lang, *rest in docs
    ]
    create_local_df(spark, masked_rows, queries.SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = queries.identify_languages(spark, str(tmp_path)).collect()
    assert len(predictions) == len(docs) and {
        row.doc_id for row in predictions if row.held_out
    } == set(held_out)
    assert sum(
        row.lang_pred == held_out[row.doc_id] for row in predictions if row.held_out
    ) >= 0.97 * len(held_out)
    assert "secret" not in {row.lang_pred for row in predictions}
