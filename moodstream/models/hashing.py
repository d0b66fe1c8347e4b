"""TF-IDF with feature hashing: terms are counted in a fixed number of buckets, so no vocabulary is needed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    get,
    inline_outer,
    lit,
    map_from_entries,
    pmod,
    transform,
)

from moodstream.execution import collect_bounded
from moodstream.functions.arrays import value_counts
from moodstream.functions.lookups import MAX_ENTRIES, constant_array
from moodstream.models.vocabulary import inverse_document_frequency

N_BUCKETS = 2000
_ROW_COUNT_BUCKET = -1


def hash_bucket(term: Column, n_buckets: int) -> Column:
    return pmod(F.hash(term), lit(n_buckets))


@dataclass(frozen=True)
class HashedTfIdf:
    """Inverse document frequency weights per bucket. Applying them is stateless and needs no shuffle."""

    rarity: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, n_buckets: int = N_BUCKETS) -> HashedTfIdf:
        """Fit on ``tokens``, computing per-bucket document frequencies and the total row count in one pass."""
        buckets = array_distinct(
            transform("tokens", lambda token: hash_bucket(token, n_buckets))
        )
        counts = (
            df.select(explode(array_append(buckets, _ROW_COUNT_BUCKET)).alias("bucket"))
            .groupBy("bucket")
            .count()
        )
        doc_freqs = dict(collect_bounded(counts, MAX_ENTRIES, "hash buckets"))
        n_docs = doc_freqs.get(_ROW_COUNT_BUCKET, 0)
        return cls(
            tuple(
                inverse_document_frequency(doc_freqs.get(bucket, 0), n_docs)
                for bucket in range(n_buckets)
            )
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a sparse MLlib vector with the same TF-IDF weights as ``term_rows``."""
        n_buckets = len(self.rarity)
        buckets = transform(
            "tokens", lambda token: hash_bucket(token, n_buckets).cast("string")
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, range(n_buckets))), "buckets", "counts"
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.rarity),
            inputCol="counts",
            outputCol="features",
        )
        return idf_scaler.transform(
            vectorizer.transform(df.withColumn("buckets", buckets))
        ).drop("buckets", "counts")

    def term_rows(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Explode each row into one row per distinct ``term``, with its count and its bucket's count and weight."""
        n_buckets = len(self.rarity)
        buckets = transform("tokens", lambda token: hash_bucket(token, n_buckets))
        counts_df = df.select(
            *keep_cols,
            value_counts(col("tokens")).alias("terms"),
            map_from_entries(value_counts(buckets)).alias("buckets"),
        )
        terms_df = counts_df.select(
            "*", inline_outer("terms").alias("term", "term_count")
        )
        return (
            terms_df.filter(col("term").isNotNull())
            .withColumn("bucket", hash_bucket(col("term"), n_buckets))
            .withColumn("bucket_count", col("buckets")[col("bucket")])
            .withColumn(
                "weight",
                col("bucket_count")
                * get(constant_array(self.rarity, "double"), col("bucket")),
            )
            .drop("terms", "buckets")
        )
