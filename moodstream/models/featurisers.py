"""Three featurisers that convert tokens to MLlib ``features``. Each is fitted once, then saved and reused."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field
from typing import Any, ClassVar

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodstream.execution import materialize
from moodstream.functions.tokens import Cleaner
from moodstream.models.hashing import HashedTfIdf
from moodstream.models.scaling import MinMaxScale
from moodstream.models.vocabulary import Vocabulary
from moodstream.models.word_vectors import SkipGram, WordVectors
from moodstream.sources import artefacts

ARTEFACT_KIND = "featuriser"


class _RowWiseFeaturiser:
    """Base class for featurisers whose state is small enough to apply as a per-row expression."""

    row_by_row: ClassVar[bool] = True

    @classmethod
    def fit_and_vectorize(
        cls, df: DataFrame
    ) -> tuple[Counts | HashedCounts, DataFrame]:
        featuriser = cls.fit(df)
        return featuriser, featuriser.vectorize(df)


@dataclass(frozen=True)
class Counts(_RowWiseFeaturiser):
    """Bag-of-words counts of the most frequent terms."""

    name: ClassVar[str] = "counts"
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame) -> Counts:
        return cls(Vocabulary.fit(df))

    def vectorize(self, df: DataFrame) -> DataFrame:
        return self.vocabulary.vectorize(df)

    def store(self, directory: str) -> dict[str, Any]:
        return asdict(self.vocabulary)

    @classmethod
    def restore(
        cls, spark: SparkSession, directory: str, state: dict[str, Any]
    ) -> Counts:
        return cls(
            Vocabulary(**{name: tuple(values) for name, values in state.items()})
        )


@dataclass(frozen=True)
class HashedCounts(_RowWiseFeaturiser):
    """Term counts per hash bucket, weighted by each bucket's inverse document frequency."""

    name: ClassVar[str] = "hashed_tf_idf"
    weights: HashedTfIdf

    @classmethod
    def fit(cls, df: DataFrame) -> HashedCounts:
        return cls(HashedTfIdf.fit(df))

    def vectorize(self, df: DataFrame) -> DataFrame:
        return self.weights.vectorize(df)

    def store(self, directory: str) -> dict[str, Any]:
        return asdict(self.weights)

    @classmethod
    def restore(
        cls, spark: SparkSession, directory: str, state: dict[str, Any]
    ) -> HashedCounts:
        return cls(HashedTfIdf(tuple(state["rarity"])))


@dataclass(frozen=True)
class MeanWordVectors:
    """The mean of the learned word vectors, min-max scaled and clipped to [0, 1].

    The vectors are joined from a table, so a stream must be featurised per micro-batch.
    """

    name: ClassVar[str] = "word2vec"
    row_by_row: ClassVar[bool] = False
    vectors: WordVectors
    scale: MinMaxScale

    @classmethod
    def fit(cls, df: DataFrame) -> MeanWordVectors:
        vectors = SkipGram().fit(df)
        return cls(
            vectors, MinMaxScale.fit(vectors.with_means(df.select("tokens")), "mean")
        )

    @classmethod
    def fit_and_embed(cls, df: DataFrame) -> tuple[MeanWordVectors, DataFrame]:
        """Fit on ``df`` and ``embed`` it. Mean vectors are computed once for both the scaler and the output."""
        vectors = SkipGram().fit(df)
        means_df = materialize(vectors.with_means(df), "mean-vectors")
        featuriser = cls(vectors, MinMaxScale.fit(means_df, "mean"))
        return featuriser, featuriser._scaled(means_df)

    @classmethod
    def fit_and_vectorize(cls, df: DataFrame) -> tuple[MeanWordVectors, DataFrame]:
        featuriser, embedded_df = cls.fit_and_embed(df)
        return featuriser, _to_feature_vectors(embedded_df, df.columns)

    def embed(self, df: DataFrame) -> DataFrame:
        """Add ``n_known`` and the mean word vector as two array columns: raw (``mean``) and ``scaled``."""
        return self._scaled(self.vectors.with_means(df))

    def vectorize(self, df: DataFrame) -> DataFrame:
        return _to_feature_vectors(self.embed(df), df.columns)

    def _scaled(self, means_df: DataFrame) -> DataFrame:
        return means_df.withColumn("scaled", self.scale.scale(col("mean")))

    def store(self, directory: str) -> dict[str, Any]:
        self.vectors.save(f"{directory}/vectors")
        return {"n_dimensions": self.vectors.n_dimensions, **asdict(self.scale)}

    @classmethod
    def restore(
        cls, spark: SparkSession, directory: str, state: dict[str, Any]
    ) -> MeanWordVectors:
        vectors = WordVectors.load(spark, f"{directory}/vectors", state["n_dimensions"])
        return cls(vectors, MinMaxScale(tuple(state["lows"]), tuple(state["highs"])))


def _to_feature_vectors(embedded_df: DataFrame, columns: list[str]) -> DataFrame:
    return embedded_df.select(
        *columns, array_to_vector(col("scaled")).alias("features")
    )


FEATURISERS = {
    featuriser_cls.name: featuriser_cls
    for featuriser_cls in (Counts, HashedCounts, MeanWordVectors)
}


@dataclass(frozen=True)
class TextFeaturiser:
    """Cleaning rules and a fitted featuriser that convert raw text to features. Copies of one fit compare equal."""

    cleaner: Cleaner
    fitted: Counts | HashedCounts | MeanWordVectors = field(compare=False)
    fit_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def fit(
        cls, name: str, df: DataFrame, cleaner: Cleaner, text_col: str = "text"
    ) -> TextFeaturiser:
        """Fit the featuriser registered under ``name`` in ``FEATURISERS`` on all rows of ``df``."""
        return cls(
            cleaner,
            FEATURISERS[name].fit(
                df.select(cleaner.tokens(col(text_col)).alias("tokens"))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextFeaturiser:
        manifest = artefacts.read(spark, path, ARTEFACT_KIND)
        return cls.restore(spark, f"{path}/{manifest['parts']}", manifest)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all state to one directory, replacing any existing featuriser."""
        parts = artefacts.new_parts_name()
        artefacts.publish(
            spark,
            path,
            ARTEFACT_KIND,
            {"parts": parts, **self.store(f"{path}/{parts}")},
        )

    def store(self, directory: str) -> dict[str, Any]:
        """Write any tables to a new ``directory`` and return the remaining state for the manifest."""
        metadata = {
            "cleaner": self.cleaner.describe(),
            "featuriser": self.fitted.name,
            "fit_id": self.fit_id,
        }
        return {**metadata, "state": self.fitted.store(directory)}

    @classmethod
    def restore(
        cls, spark: SparkSession, directory: str, manifest: dict[str, Any]
    ) -> TextFeaturiser:
        featuriser = FEATURISERS[manifest["featuriser"]].restore(
            spark, directory, manifest["state"]
        )
        return cls(
            Cleaner.described_by(manifest["cleaner"]), featuriser, manifest["fit_id"]
        )

    def with_tokens(self, df: DataFrame, text_col: str = "value") -> DataFrame:
        return df.withColumn("tokens", self.cleaner.tokens(col(text_col)))

    def vectorize(self, df: DataFrame, text_col: str = "value") -> DataFrame:
        """Add ``tokens`` and ``features`` to every row."""
        return self.fitted.vectorize(self.with_tokens(df, text_col))
