"""Vocabulary selection for count features, deterministic across runs and clusters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    get,
    posexplode_outer,
    sort_array,
)

from moodstream.execution import collect_bounded, create_local_df
from moodstream.functions.arrays import occurrences
from moodstream.functions.lookups import MAX_ENTRIES, constant_array, vocabulary_indices

_STORAGE_SCHEMA = "term string, term_index int, n_occurrences bigint, n_rows bigint"


class EmptyVocabularyError(ValueError):
    """Raised when no token meets the minimum document frequency."""


@dataclass(frozen=True)
class VocabularyRule:
    """Select the ``max_terms`` most frequent tokens among those that appear in at least ``min_rows`` rows.

    Ties are broken alphabetically. In MLlib's ``CountVectorizer`` tie-breaking depends on partitioning, so
    its vocabulary can change between runs.
    """

    max_terms: int = 2000
    min_rows: int = 5

    def __post_init__(self):
        if not 0 < self.max_terms <= MAX_ENTRIES:
            raise ValueError(
                f"A vocabulary has from 1 to {MAX_ENTRIES:,} terms, not {self.max_terms:,}."
            )

    def choose(self, term_stats_df: DataFrame, allow_empty: bool = False) -> list[Row]:
        """Collect the top terms' rows in vocabulary order. Requires ``term``, ``n_occurrences`` and ``n_rows``."""
        frequent_df = term_stats_df.filter(col("n_rows") >= self.min_rows)
        top_terms = frequent_df.orderBy(desc("n_occurrences"), "term").take(
            self.max_terms
        )
        if not top_terms and not allow_empty:
            raise EmptyVocabularyError(
                f"The vocabulary is empty: no token occurs in {self.min_rows} or more training rows. "
                "Supply more labelled text or lower min_rows."
            )
        return top_terms


DEFAULT_RULE = VocabularyRule()


def explode_terms(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode ``tokens`` into ``term`` rows, with ``is_first`` marking a term's first occurrence per input row."""
    sorted_tokens_df = df.select(*keep_cols, sort_array("tokens").alias("ordered"))
    exploded_df = sorted_tokens_df.select(
        "*", posexplode_outer("ordered").alias("position", "term")
    )
    is_first = ~col("term").eqNullSafe(get("ordered", col("position") - 1))
    return (
        exploded_df.filter(col("term").isNotNull())
        .withColumn("is_first", is_first)
        .drop("ordered", "position")
    )


def term_statistics(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each term's count (``n_occurrences``) and document frequency (``n_rows``) in one pass and shuffle."""
    return (
        explode_terms(df, *group_cols)
        .groupBy(*group_cols, "term")
        .agg(F.count("*").alias("n_occurrences"), count_if("is_first").alias("n_rows"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms in index order, with their counts and document frequencies in the training data.

    Applying it is a stateless transformation of ``tokens``, so it works on any batch or streaming DataFrame.
    """

    terms: tuple[str, ...]
    n_occurrences: tuple[int, ...]
    n_rows: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        rule: VocabularyRule = DEFAULT_RULE,
        allow_empty: bool = False,
    ) -> Vocabulary:
        return cls._from_rows(rule.choose(term_statistics(df), allow_empty))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        rows = collect_bounded(
            spark.read.schema(_STORAGE_SCHEMA).parquet(path),
            MAX_ENTRIES,
            "vocabulary terms",
        )
        return cls._from_rows(sorted(rows, key=lambda row: row.term_index))

    @classmethod
    def _from_rows(cls, rows: list[Row]) -> Vocabulary:
        return cls(
            *(
                tuple(row[name] for row in rows)
                for name in ("term", "n_occurrences", "n_rows")
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary as Parquet. ``path`` must not already exist."""
        self.table(spark).coalesce(1).write.parquet(path)

    def table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            zip(self.terms, range(len(self.terms)), self.n_occurrences, self.n_rows),
            _STORAGE_SCHEMA,
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the term counts as a sparse MLlib vector."""
        return CountVectorizerModel.from_vocabulary(
            list(self.terms), "tokens", "features"
        ).transform(df)

    def count_rows(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return each row's non-zero term counts in long format: ``term_index``, ``term`` and ``count``."""
        indexed_df = df.select(
            *keep_cols, vocabulary_indices(self.terms, col("tokens")).alias("known")
        )
        exploded_df = indexed_df.select(
            "*", explode(array_distinct("known")).alias("term_index")
        )
        count = occurrences(col("known"), col("term_index"))
        term = get(constant_array(self.terms, "string"), col("term_index"))
        return exploded_df.select(
            *keep_cols, "term_index", term.alias("term"), count.alias("count")
        )

    def tf_idf_rows(
        self, df: DataFrame, n_training_rows: int, *keep_cols: str
    ) -> DataFrame:
        """Like ``count_rows``, but return a TF-IDF ``weight`` instead of ``count``."""
        idf = constant_array(
            (inverse_document_frequency(n, n_training_rows) for n in self.n_rows),
            "double",
        )
        weight = col("count") * get(idf, col("term_index"))
        return self.count_rows(df, *keep_cols).select(
            *keep_cols, "term_index", "term", weight.alias("weight")
        )


def inverse_document_frequency(n_rows_with_term: int, n_rows: int) -> float:
    """Return the smoothed inverse document frequency, as in MLlib's ``IDF``."""
    return math.log((n_rows + 1) / (n_rows_with_term + 1))
