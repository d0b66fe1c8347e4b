"""Skip-gram embeddings for every word in a corpus, and mean-pooled embeddings for posts.

The vocabulary grows with the corpus, so the vectors are kept in a DataFrame. Training uses mini-batch gradient
ascent with negative sampling and tied target and context vectors. Each round looks up the vectors for its batch of
word pairs and sums the gradient per word. Together, the rounds make one epoch over the pairs.

Words are encoded as 64-bit ids. The vectors of a bounded set of frequent words are broadcast, so only pairs with a
rare word are shuffled, and that shuffle has no hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    posexplode_outer,
    rint,
    size,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from moodstream.execution import cached, materialize, scratch_tables
from moodstream.functions.lookups import constant_array
from moodstream.functions.splits import SEED
from moodstream.operators.skew import (
    MAX_BROADCAST_BYTES,
    SkewAwareLookup,
    aggregate_for_skew_join,
)

_STORAGE_SCHEMA = "word string, n_occurrences bigint, vector array<double>"
# Quantising at this scale makes sums exact, and therefore independent of row order and partitioning.
_QUANTISATION_SCALE = float(2**20)
_INITIAL_RANGE = 0.05
_DAMPING_PAIRS = 4


@dataclass(frozen=True)
class SkipGram:
    """A skip-gram trainer and its hyperparameters.

    Each vector is updated by its mean gradient in the round, so rare words learn as fast as frequent ones. The
    learning rate decays linearly from ``step_size`` to avoid overshooting in the last rounds. All words share one
    weighted sample of ``n_noise_words`` negatives. ``max_broadcast_bytes`` limits the size of the vectors broadcast
    to each executor, and does not affect the result.
    """

    n_dimensions: int = 3
    window: int = 5
    n_rounds: int = 4
    step_size: float = 10.0
    n_noise_words: int = 64
    seed: int = SEED
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def fit(self, df: DataFrame) -> WordVectors:
        """Train word vectors on the ``tokens`` column. The result does not depend on the input partitioning.

        The tokens are cached while words and pairs are counted concurrently. Both counts use map-side aggregation,
        so no text is shuffled and duplicate texts need not be in the same partition.
        """
        with scratch_tables(df.sparkSession, "skip-gram") as store:
            with (
                cached(df.select("tokens")) as tokens_df,
                store.meanwhile(self._pairs(tokens_df)) as pairs_future,
                store.meanwhile(self._initial(tokens_df)) as words_future,
            ):
                train_step = _TrainingStep(self)
                vectors_df = words_df = words_future.result()
                row_bytes = lit(_estimate_vector_row_bytes(self.n_dimensions))
                lookup = SkewAwareLookup.of(
                    words_df, "n_occurrences", row_bytes, self.max_broadcast_bytes
                )
            pairs_df = pairs_future.result()
            for round_index in range(self.n_rounds):
                learning_rate = self.step_size * (1 - round_index / self.n_rounds)
                vectors_df = store(
                    train_step(
                        vectors_df,
                        lookup,
                        self._share(pairs_df, round_index),
                        learning_rate,
                    )
                )
                store.keep_only(words_df, pairs_df, vectors_df)
            word_vectors_df = words_df.drop("vector").join(
                vectors_df.select("id", "vector"), "id"
            )
            materialized_df = materialize(word_vectors_df.drop("id"), "word-vectors")
            return WordVectors(
                self.n_dimensions, materialized_df, self.max_broadcast_bytes
            )

    def initial_vector(self, word: Column) -> Column:
        """Return a small pseudorandom vector determined only by the word and the seed."""
        return self._random_vector(_word_id(word))

    def _random_vector(self, word_id: Column) -> Column:
        samples = (
            _hash_uniform(word_id, self.seed, dim) for dim in range(self.n_dimensions)
        )
        return array(
            *(_quantise((2 * sample - 1) * _INITIAL_RANGE) for sample in samples)
        )

    def _initial(self, df: DataFrame) -> DataFrame:
        """Return ``word``, ``id``, ``n_occurrences`` and the initial ``vector`` for each distinct word."""
        by_word = _explode_tokens(df).groupBy("word")
        words_df = by_word.agg(
            _word_id(col("word")).alias("id"), count("*").alias("n_occurrences")
        )
        return words_df.withColumn("vector", self._random_vector(col("id")))

    def _pairs(self, df: DataFrame) -> DataFrame:
        """Count co-occurrences (``n_pairs``) of different word ids (``one``, ``other``) within the context window."""
        encoded_df = df.select(transform("tokens", _word_id).alias("ids"))
        positions_df = encoded_df.select(
            "ids", posexplode_outer("ids").alias("position", "id")
        )
        context_id = explode(F.slice("ids", col("position") + 2, self.window)).alias(
            "next"
        )
        cooccurrences_df = positions_df.select("id", context_id).filter(
            col("id") != col("next")
        )
        pair_key = least("id", "next").alias("one"), greatest("id", "next").alias(
            "other"
        )
        return cooccurrences_df.groupBy(*pair_key).agg(count("*").alias("n_pairs"))

    def _share(self, pairs_df: DataFrame, round_index: int) -> DataFrame:
        """Return one round's mini-batch, distributing each pair's occurrences round-robin across the rounds."""
        offset = pmod(
            F.hash("one", "other", lit(self.seed)) + col("round"), lit(self.n_rounds)
        )
        n_batch_pairs = call_function(
            "div", col("n_pairs") + offset, lit(self.n_rounds)
        )
        batch_df = pairs_df.withColumn(
            "round", _runtime_constant(round_index, "bigint")
        ).select("one", "other", n_batch_pairs.alias("n_pairs"))
        return batch_df.filter(col("n_pairs") > 0)


class _TrainingStep:
    """One training round over ``id, n_occurrences, vector``, with one shuffle by word.

    Positive-pair gradients (``pull``) are summed before the shuffle. Negative-sample gradients (``push``) depend on
    no other row, so they are summed after it, and only for words that have a pair in this round.
    Gradient rows far outnumber words, so they use scalar columns, which Spark copies much faster than arrays.
    """

    def __init__(self, config: SkipGram):
        dims = range(config.n_dimensions)
        n_pairs = col("n_pairs")
        error = col("error")
        self._n_noise_words = config.n_noise_words
        self._priority = col("n_occurrences") / (
            1 - _hash_uniform(col("id"), config.seed, -1)
        )
        self._noise_fields = [*(f"noise{dim}" for dim in dims), "weight"]

        def unpack_vector(vector_col: str, prefix: str) -> list[Column]:
            return [get(vector_col, dim).alias(f"{prefix}{dim}") for dim in dims]

        def dot(left_prefix: str, right_prefix: str) -> Column:
            return sum(
                col(f"{left_prefix}{dim}") * col(f"{right_prefix}{dim}") for dim in dims
            )

        def compute_positive_gradient(target: str, context: str) -> Column:
            components = (
                _quantise(error * col(f"{context}{dim}")).alias(f"pull{dim}")
                for dim in dims
            )
            return struct(col(target).alias("id"), *components)

        def update_component(dim: int) -> Column:
            gradient = F.max(f"pull{dim}") - F.max(n_pairs) * F.sum(
                _quantise(error * col(f"noise{dim}"))
            )
            rate = F.max("size") / (F.max(n_pairs) + _DAMPING_PAIRS)
            return _quantise(F.max(f"own{dim}") + coalesce(rate * gradient, lit(0.0)))

        self._own = unpack_vector("vector", "own")
        self._both = [
            *unpack_vector("one_vector", "one"),
            *unpack_vector("other_vector", "other"),
        ]
        self._pull_error = _sigmoid(-dot("one", "other"))
        self._pulls = inline(
            array(
                compute_positive_gradient("one", "other"),
                compute_positive_gradient("other", "one"),
            )
        )
        self._totals = [
            *(F.sum(name).alias(name) for name in ("n_occurrences", "n_pairs")),
            *(F.max(f"own{dim}").alias(f"own{dim}") for dim in dims),
            *(F.sum(col(f"pull{dim}") * n_pairs).alias(f"pull{dim}") for dim in dims),
        ]
        self._push_error = col("weight") * _sigmoid(dot("own", "noise"))
        self._moved = array(*map(update_component, dims)).alias("vector")

    def __call__(
        self,
        vectors_df: DataFrame,
        lookup: SkewAwareLookup,
        pairs_df: DataFrame,
        learning_rate: float,
    ) -> DataFrame:
        pair_vectors_df = lookup.attach(
            pairs_df,
            {"one_vector": "one", "other_vector": "other"},
            vectors_df,
            "id",
            "vector",
        )
        pair_errors_df = pair_vectors_df.select(
            "one", "other", "n_pairs", *self._both
        ).withColumn("error", self._pull_error)
        gradients_df = pair_errors_df.select("n_pairs", self._pulls)
        current_df = vectors_df.select("id", "n_occurrences", *self._own)
        totals_df = (
            gradients_df.unionByName(current_df, allowMissingColumns=True)
            .groupBy("id")
            .agg(*self._totals)
        )
        negatives = inline_outer(
            when(col("n_pairs").isNotNull(), self._noise(vectors_df))
        )
        with_negatives_df = totals_df.withColumn(
            "size", _runtime_constant(learning_rate, "double")
        ).select("*", negatives)
        by_word = with_negatives_df.withColumn("error", self._push_error).groupBy("id")
        return by_word.agg(F.max("n_occurrences").alias("n_occurrences"), self._moved)

    def _noise(self, vectors_df: DataFrame) -> Column:
        """Draw negatives by priority sampling on word frequency, returning each one's vector components and weight."""
        candidates_df = vectors_df.select(
            "id", "n_occurrences", "vector", self._priority.alias("priority")
        )
        samples = candidates_df.orderBy(desc("priority"), "id").take(
            self._n_noise_words + 1
        )
        threshold = samples.pop().priority if len(samples) > self._n_noise_words else 0
        weights = [max(row.n_occurrences, threshold) for row in samples]
        negatives = (
            [*row.vector, weight / sum(weights)]
            for row, weight in zip(samples, weights)
        )
        fields = ", ".join(f"{name}: double" for name in self._noise_fields)
        return constant_array(
            (dict(zip(self._noise_fields, values)) for values in negatives),
            f"struct<{fields}>",
        )


@dataclass(frozen=True)
class WordVectors:
    """Trained embeddings. ``table`` holds ``word``, ``n_occurrences`` and ``vector`` for every word in the corpus."""

    n_dimensions: int
    table: DataFrame
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def load(cls, spark: SparkSession, path: str, n_dimensions: int) -> WordVectors:
        return cls(n_dimensions, spark.read.schema(_STORAGE_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Write the vectors as Parquet. ``path`` must not already exist."""
        self.table.write.parquet(path)

    def with_means(self, df: DataFrame) -> DataFrame:
        """Add the ``mean`` vector of each row's ``tokens``, and ``n_known``, the number of in-vocabulary tokens.

        Out-of-vocabulary tokens and rows with no tokens get zero vectors. Texts are deduplicated before the lookup,
        and frequent words are looked up without a shuffle. When the sums are joined back, adaptive query execution
        can split partitions skewed by heavily duplicated texts. ``df`` is read twice and cannot be streaming.
        """
        dims = range(self.n_dimensions)
        keyed_df = df.withColumn("text_key", unhex(md5(array_join("tokens", " "))))
        words_df = _explode_tokens(
            keyed_df.select("text_key", "tokens").distinct(), "text_key"
        )
        sums_df = aggregate_for_skew_join(
            self._lookup.attach(
                words_df, {"vector": "word"}, self.table, "word", "vector"
            ),
            "text_key",
            count("*").cast("int").alias("n_known"),
            array(*(F.sum(col("vector")[dim]) for dim in dims)).alias("mean"),
        )
        mean = (
            coalesce(try_divide(col("mean")[dim], size("tokens")), lit(0.0))
            for dim in dims
        )
        joined_df = keyed_df.join(sums_df, "text_key", "left").drop("text_key")
        return joined_df.withColumns(
            {"n_known": coalesce("n_known", lit(0)), "mean": array(*mean)}
        )

    @cached_property
    def _lookup(self) -> SkewAwareLookup:
        row_bytes = octet_length("word") + _estimate_vector_row_bytes(self.n_dimensions)
        return SkewAwareLookup.of(
            self.table, "n_occurrences", row_bytes, self.max_broadcast_bytes
        )


def _explode_tokens(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``tokens`` into one ``word`` row per token.

    Uses ``explode_outer`` because with ``explode`` Catalyst would infer a filter that cleans each text again.
    """
    return df.select(*keep_cols, explode_outer("tokens").alias("word")).filter(
        col("word").isNotNull()
    )


def _runtime_constant(value: float, data_type: str) -> Column:
    """Return a constant that is not inlined in generated code, so all rounds reuse one compiled plan."""
    return explode(constant_array([value], data_type))


def _word_id(word: Column) -> Column:
    """Hash a word to a 64-bit id, avoiding a dictionary. Words whose hashes collide share a vector."""
    return xxhash64(word)


def _hash_uniform(word_id: Column, seed: int, stream: int) -> Column:
    return pmod(xxhash64(word_id, lit(seed), lit(stream)), lit(2**40)) / float(2**40)


def _estimate_vector_row_bytes(n_dimensions: int) -> int:
    """Estimate the size in bytes of a Spark row holding a key and a vector."""
    return 8 * (n_dimensions + 5)


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _quantise(value: Column) -> Column:
    return rint(value * _QUANTISATION_SCALE) / _QUANTISATION_SCALE
