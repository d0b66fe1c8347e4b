"""Identify languages using unigram models over a fixed vocabulary of subword pieces.

Each language has its own probability for every piece. Instead of fixing one tokenisation, the forward algorithm sums
over all segmentations of a text, so each language can favour different pieces. The probabilities are learned by
expectation maximisation (EM). Words are lowercased and prefixed with a space. Pieces never cross word boundaries, so
the likelihood of a text is the product of its word likelihoods, and each distinct word is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodstream.execution import collect_bounded, scratch_tables
from moodstream.llm.batches import raw_bytes, split_words, slice_text_batches
from moodstream.llm.frames import select_id_and_text, text_or_empty
from moodstream.llm.piece_lattice import Lattice, PieceVocabulary
from moodstream.session import distribute_package

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SPLIT_BYTES = 8 << 20
LATTICE_BYTES = 128 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log probabilities for each vocabulary piece.

    Model size is bounded by the vocabulary size times ``MAX_LANGUAGES``, regardless of the training data.
    """

    vocabulary: PieceVocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        vocabulary: PieceVocabulary,
        n_rounds: int = 4,
        smoothing: float = 1e-3,
    ) -> LanguageModel:
        """Train a model on every word of ``labelled_docs(text, lang)``.

        Word counts are computed once and reused in each EM round. Each language spreads a ``smoothing`` fraction of
        its probability mass uniformly over all pieces, so an unseen piece favours no language. The priors are each
        language's share of the total word count.

        Rows with a null language or no words are ignored, as are other columns. Duplicate rows count each time.
        With no usable rows, the model has no languages. More than ``MAX_LANGUAGES`` languages raise an error.
        """
        spark = labelled_docs.sparkSession
        n_pieces = len(vocabulary.pieces)
        distribute_package(spark)
        training_docs = labelled_docs.filter(col("lang").isNotNull()).select(
            "lang", text_or_empty().alias("text")
        )
        with scratch_tables(spark, "language-id") as store:
            partial_counts = training_docs.mapInArrow(
                _count_words, "lang string, text string, n long"
            )
            word_counts = store(
                partial_counts.groupBy("lang", "text").agg(F.sum("n").alias("n"))
            )
            totals = dict(
                sorted(
                    collect_bounded(
                        word_counts.groupBy("lang").sum("n"), MAX_LANGUAGES, "languages"
                    )
                )
            )
            priors = np.log(
                [n_words / sum(totals.values()) for n_words in totals.values()]
            )
            model = cls(
                vocabulary,
                tuple(totals),
                priors,
                np.full((len(totals), n_pieces), -np.log(n_pieces), "float32"),
            )
            for _ in range(n_rounds if totals else 0):
                piece_counts = model._expected_uses(word_counts)
                probs = (1 - smoothing) * piece_counts / piece_counts.sum(
                    axis=1, keepdims=True
                ) + smoothing / n_pieces
                model = cls(
                    vocabulary,
                    model.languages,
                    priors,
                    np.log(probs).astype(np.float32),
                )
            return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        vocabulary = PieceVocabulary(
            spark.read.parquet(f"{path}/pieces").toArrow()["piece"].to_pylist()
        )
        languages = spark.read.parquet(f"{path}/languages").toArrow().sort_by("lang")
        log_probs = (
            pc.list_flatten(languages["log_probabilities"])
            .to_numpy()
            .reshape(-1, len(vocabulary.pieces))
        )
        return cls(
            vocabulary,
            tuple(languages["lang"].to_pylist()),
            languages["log_prior"].to_numpy(),
            log_probs,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its vocabulary to a new directory."""
        languages = {
            "lang": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_probabilities": pa.array(
                list(self.log_probabilities), pa.list_(pa.float32())
            ),
        }
        spark.createDataFrame(
            pa.table({"piece": self.vocabulary.pieces})
        ).write.parquet(f"{path}/pieces")
        spark.createDataFrame(pa.table(languages)).write.parquet(f"{path}/languages")

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score`` for each row of ``docs(doc_id, text)``, without a shuffle.

        Each prediction depends only on the row's text. ``score`` is the posterior probability of the most likely
        language; ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages. Long texts are not truncated. Duplicate rows get identical results,
        null ids are preserved, other columns are ignored regardless of name, and empty input gives empty output.
        """
        distribute_package(docs.sparkSession)
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return select_id_and_text(docs).mapInArrow(
            partial(_predict, model_bc), "doc_id long, lang_pred string, score double"
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods of shape ``(n_languages, n_texts)``, marginalised over all segmentations."""
        words, codes, text_indices = _dictionary_encode_words(texts)
        word_scores = np.zeros((len(self.languages), len(words)), np.float32)
        for batch, lattice in self._lattices(
            [pa.record_batch({"text": words, "code": np.arange(len(words))})]
        ):
            for row, log_probs in zip(word_scores, self.log_probabilities):
                row[batch["code"].to_numpy()] = lattice.log_likelihoods(
                    log_probs[lattice.pieces]
                )
        return np.reshape(
            [np.bincount(text_indices, row[codes], len(texts)) for row in word_scores],
            (-1, len(texts)),
        )

    def _lattices(
        self, word_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
        for batch in slice_text_batches(word_batches, LATTICE_BYTES):
            yield batch, Lattice(
                self.vocabulary,
                *raw_bytes(pc.binary_replace_slice(batch["text"], 0, 0, " ")),
            )

    def _expected_uses(self, word_counts: DataFrame) -> np.ndarray:
        """Compute the expected piece counts per language over all segmentations of the words (the E-step)."""
        model_bc = word_counts.sparkSession.sparkContext.broadcast(self)
        partial_counts = word_counts.mapInArrow(
            partial(_compute_expected_counts, model_bc), "cell long, uses double"
        )
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        model_bc.destroy()
        piece_counts = np.zeros(self.log_probabilities.shape)
        piece_counts.flat[total_counts["cell"].to_numpy()] = total_counts[
            "uses"
        ].to_numpy()
        return piece_counts


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercased words, plus the dictionary code and text index of each occurrence."""
    words, offsets = split_words(texts)
    original_case = words.dictionary_encode()
    lowercased = pc.utf8_lower(original_case.dictionary).dictionary_encode()
    codes = lowercased.indices.to_numpy()[original_case.indices.to_numpy()]
    return (
        lowercased.dictionary,
        codes,
        np.repeat(np.arange(len(texts)), np.diff(offsets)),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, SPLIT_BYTES):
        (dictionary, codes, text_indices), langs = (
            _dictionary_encode_words(batch["text"]),
            batch["lang"].dictionary_encode(),
        )
        lang_indices = langs.indices.to_numpy().astype(np.int64)[text_indices]
        packed_keys, counts = np.unique(lang_indices << 32 | codes, return_counts=True)
        words = dictionary.take(packed_keys & 0xFFFFFFFF)
        yield pa.record_batch(
            {
                "lang": langs.dictionary.take(packed_keys >> 32),
                "text": words,
                "n": counts,
            }
        )


def _compute_expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    log_probs = model.log_probabilities.ravel()
    piece_counts = np.zeros(model.log_probabilities.size)
    for batch, lattice in model._lattices(batches):
        lang_indices = (
            pc.index_in(batch["lang"], pa.array(model.languages))
            .to_numpy()
            .astype(np.int64)
        )
        flat_indices = (
            lang_indices[lattice.words] * len(model.vocabulary.pieces) + lattice.pieces
        )
        np.add.at(
            piece_counts,
            flat_indices,
            lattice.expected_uses(log_probs[flat_indices], batch["n"].to_numpy()),
        )
    yield pa.record_batch(
        {"cell": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts != 0]}
    )


def _predict(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in slice_text_batches(batches, SPLIT_BYTES):
        best_idx = np.full(batch.num_rows, len(model.languages))
        score = np.zeros(batch.num_rows)
        if model.languages:
            has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            logits = (
                model.log_likelihoods(batch["text"])[:, has_letter]
                + model.log_priors[:, None]
            )
            best_idx[has_letter], score[has_letter] = logits.argmax(axis=0), 1 / np.exp(
                logits - logits.max(axis=0)
            ).sum(axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(best_idx),
                "score": score,
            }
        )
