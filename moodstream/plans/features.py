"""Feature engineering on labelled posts: train/test split, vocabulary, term counts, TF-IDF and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, size, when

from moodstream.execution import cached
from moodstream.functions.splits import TRAIN_PERCENT, split_bucket
from moodstream.models.featurisers import HashedCounts, MeanWordVectors, TextFeaturiser
from moodstream.models.hashing import HashedTfIdf
from moodstream.models.scaling import MinMaxScale
from moodstream.models.vocabulary import Vocabulary
from moodstream.models.word_vectors import SkipGram
from moodstream.operators.deliveries import get_first_deliveries
from moodstream.session import create_scratch_dir
from moodstream.sources.tables import Tables


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled posts to an 80/20 train/test split that is deterministic across runs and clusters."""
    bucketed = (
        Tables(spark, data_dir)
        .read("labelled_posts")
        .select("id", split_bucket(col("id")).alias("bucket"))
    )
    return bucketed.withColumn(
        "split", when(col("bucket") < TRAIN_PERCENT, "train").otherwise("test")
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2000-term vocabulary for count features and return each term with its count."""
    return Vocabulary.fit(_corpus_tokens(spark, data_dir)).table(spark)


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vocabulary terms in each labelled post and save the vocabulary for other jobs to load."""
    corpus = _corpus_tokens(spark, data_dir)
    vocabulary = Vocabulary.fit(corpus, allow_empty=True)
    vocabulary.save(spark, f"{create_scratch_dir(spark, 'vocabulary')}/terms")
    return vocabulary.count_rows(corpus, "id")


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the vocabulary terms in each labelled post."""
    corpus = _corpus_tokens(spark, data_dir)
    n_rows = Tables(spark, data_dir).read("labelled_posts").count()
    return Vocabulary.fit(corpus, allow_empty=True).tf_idf_rows(corpus, n_rows, "id")


def hashed_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF over 2000 hash buckets, listed by term to expose hash collisions."""
    corpus = _corpus_tokens(spark, data_dir)
    return HashedTfIdf.fit(corpus).term_rows(corpus, "id")


def word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-dimensional skip-gram embedding for every word in the corpus."""
    vectors = SkipGram().fit(_corpus_tokens(spark, data_dir))
    return vectors.table.select(
        "word",
        "n_occurrences",
        *_vector_to_columns("vector", "v", vectors.n_dimensions),
    )


def post_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled post's mean word vector, both unscaled (``m``) and scaled to [0, 1] (``x``)."""
    with cached(_corpus_tokens(spark, data_dir)) as corpus:
        featuriser, embeddings = MeanWordVectors.fit_and_embed(corpus)
    return embeddings.select(
        "id",
        size("tokens").alias("n_tokens"),
        *_vector_to_columns("mean", "m", featuriser.vectors.n_dimensions),
        *_vector_to_columns("scaled", "x", featuriser.vectors.n_dimensions),
    )


def reuse_hashed_featuriser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hashed TF-IDF on the corpus, save and reload it, then apply it to the corpus and deduplicated feed."""
    tables = Tables(spark, data_dir)
    featuriser = _round_trip_featuriser(HashedCounts.name, tables)
    corpus = tables.corpus().select(
        lit("corpus").alias("source"), "id", col("text").alias("value")
    )
    first_deliveries = get_first_deliveries(
        tables.read("posts").select("post_id", "received_at", "value")
    )
    feed = first_deliveries.select(
        lit("feed").alias("source"), col("post_id").alias("id"), "value"
    )
    terms = featuriser.fitted.weights.term_rows(
        featuriser.with_tokens(corpus.union(feed)), "source", "id"
    )
    return terms.drop("bucket_count")


def reuse_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the corpus word vectors, then return them with each delivery's scaled embedding."""
    tables = Tables(spark, data_dir)
    featuriser = _round_trip_featuriser(MeanWordVectors.name, tables)
    vectors = featuriser.fitted.vectors
    words = vectors.table.select(
        lit("word").alias("section"), "word", col("vector").alias("x")
    )
    posts = featuriser.fitted.embed(featuriser.with_tokens(tables.posts())).select(
        lit("post").alias("section"),
        "post_id",
        "received_at",
        "n_known",
        col("scaled").alias("x"),
    )
    combined = words.unionByName(posts, allowMissingColumns=True)
    feature_columns = _vector_to_columns("x", "x", vectors.n_dimensions)
    return combined.select(
        "section", "word", "post_id", "received_at", "n_known", *feature_columns
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each dimension of the stored embeddings to [0, 1], returning one row per element."""
    embeddings = Tables(spark, data_dir).read("embeddings")
    scaler = MinMaxScale.fit(embeddings, "embedding")
    elements = embeddings.select(
        "vec_id", posexplode("embedding").alias("dim", "element")
    )
    return elements.select(
        "vec_id",
        "dim",
        scaler.scale_element(col("element"), col("dim")).alias("scaled"),
    )


def _corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return tables.corpus().select(
        "id", tables.cleaner().tokens(col("text")).alias("tokens")
    )


def _round_trip_featuriser(name: str, tables: Tables) -> TextFeaturiser:
    path = create_scratch_dir(tables.spark, "featuriser")
    TextFeaturiser.fit(name, tables.corpus(), tables.cleaner()).save(tables.spark, path)
    return TextFeaturiser.load(tables.spark, path)


def _vector_to_columns(vector: str, prefix: str, n_dimensions: int) -> list:
    return [col(vector)[dim].alias(f"{prefix}{dim + 1}") for dim in range(n_dimensions)]
