"""Near-duplicate document detection using MinHash LSH, odd sketches and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, row_number

from moodstream.execution import materialize, scratch_tables
from moodstream.llm.batches import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from moodstream.llm.components import with_component, connected_components
from moodstream.llm.frames import (
    select_id_and_text,
    bloom_semi_join,
    bloom_anti_join,
    unused_name,
)
from moodstream.llm.linking import BlockSize, link_within_groups
from moodstream.llm.minhash import MinHash
from moodstream.operators.skew import aggregate_for_skew_join
from moodstream.session import distribute_package

SIGNATURE_SCHEMA = "doc_id long, n_bytes long, n_shingles long, set_digest binary, bands array<long>, sketch binary"
SIGNATURE_BATCH_BYTES = 1 << 20
SKETCH_BLOCK = BlockSize(rows=1000)
TEXT_BLOCK = BlockSize(rows=200)


def find_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    sketch_block: BlockSize = SKETCH_BLOCK,
    text_block: BlockSize = TEXT_BLOCK,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Two documents match if the Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. Matching runs in three stages:

    1. Documents with identical shingle sets are linked to the smallest id, which represents them in later stages.
    2. Within each LSH bucket, odd sketches cluster the documents that may meet the threshold.
    3. Within each candidate cluster, full shingle sets verify the matches. Only this stage compares texts.

    Bucket size is not capped. The block sizes bound task memory and do not affect the result.

    Null, empty and blank texts have no shingles and match nothing. Rows that share an id count as one document with
    the matches of all its texts, but each still gets an output row. A row with a null id matches nothing, has no
    component and is kept. Long texts are not truncated. Other columns are ignored regardless of their names.
    Empty input produces empty output.
    """
    doc_texts = select_id_and_text(docs)
    distribute_package(docs.sparkSession)
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        signatures = store(
            doc_texts.mapInArrow(
                partial(_compute_signatures, minhash), SIGNATURE_SCHEMA
            )
        )
        valid_signatures = signatures.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        first_ids = aggregate_for_skew_join(
            valid_signatures, "set_digest", F.min("doc_id").alias("first_id")
        )
        exact_groups = store(valid_signatures.join(first_ids, "set_digest"))
        representatives = exact_groups.filter(col("doc_id") == col("first_id"))

        buckets = representatives.select(
            explode("bands").alias("group"), "doc_id", lit(0).alias("n_bytes")
        )
        sketches = representatives.select("doc_id", col("sketch").alias("payload"))
        candidate_edges = link_within_groups(
            buckets, sketches, partial(_compare_sketches, minhash), sketch_block, store
        )
        candidate_clusters = connected_components(candidate_edges, store)

        members = with_component(
            representatives, "doc_id", candidate_clusters, "group"
        ).select("group", "doc_id", "n_bytes")
        candidate_ids = candidate_clusters.select(
            explode(array("node", "component")).alias("doc_id")
        )
        texts = bloom_semi_join(doc_texts, "doc_id", candidate_ids).withColumnRenamed(
            "text", "payload"
        )
        verified_edges = link_within_groups(
            members, texts, partial(_compare_sets, minhash), text_block, store
        )
        components = connected_components(
            verified_edges.union(exact_groups.select("doc_id", "first_id")), store
        )

        labelled = with_component(signatures, "doc_id", components, "component_id")
        is_kept = col("doc_id").eqNullSafe(col("component_id"))
        return materialize(
            labelled.select(
                "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
            ),
            "groups",
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_duplicate_groups``, preserving all columns.

    Ties on id are broken by the smallest text. Rows with a null id are all kept. Dropped and duplicated ids are
    identified from the ids alone, to avoid shuffling the text of unaffected rows.
    """
    groups = find_duplicate_groups(docs, minhash).filter(col("doc_id").isNotNull())
    affected_ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    affected_ids = materialize(affected_ids, "affected-ids")
    row_number_col = unused_name(docs.columns, "copy")
    retained = bloom_semi_join(docs, "doc_id", affected_ids).join(
        affected_ids.filter(~col("kept")), "doc_id", "left_anti"
    )
    docs_with_id = retained.filter(col("doc_id").isNotNull())
    ranked = docs_with_id.withColumn(
        row_number_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    unaffected = bloom_anti_join(docs, "doc_id", affected_ids).unionByName(
        retained.filter(col("doc_id").isNull())
    )
    return unaffected.unionByName(
        ranked.filter(col(row_number_col) == 1).drop(row_number_col)
    )


def _compute_signatures(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, SIGNATURE_BATCH_BYTES):
        shingle_sets = minhash.shingle_sets(batch["text"])
        samples = minhash.samples(shingle_sets)
        bands = minhash.band_keys(samples)
        sketches = minhash.odd_sketches(samples)
        row_offsets = np.arange(len(shingle_sets) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "bands": pa.ListArray.from_arrays(
                    pa.array(row_offsets * minhash.n_bands, pa.int32()), bands.ravel()
                ),
                "sketch": binary_array(
                    sketches.ravel(), row_offsets * sketches.shape[1]
                ),
            }
        )


def _compare_sketches(
    minhash: MinHash, payloads: list[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = np.frombuffer(b"".join(payloads), np.uint64).reshape(len(payloads), -1)

    def may_be_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            sketches[candidates] ^ sketches[query]
        ).sum(axis=1)
        return minhash.estimate(hamming_distances) >= minhash.min_estimate

    return may_be_similar


def _compare_sets(
    minhash: MinHash, texts: list[str]
) -> Callable[[int, np.ndarray], np.ndarray]:
    shingle_sets = minhash.shingle_sets(pa.array(texts, pa.string()))
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )

    def are_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        in_query = np.zeros(len(vocabulary), bool)
        in_query[shingle_ids[offsets[query] : offsets[query + 1]]] = True
        cumulative_matches = sizes_to_offsets(
            in_query[shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]]
        )
        intersection_sizes = np.diff(
            cumulative_matches[sizes_to_offsets(sizes[candidates])]
        )
        return (intersection_sizes > 0) & (
            100 * intersection_sizes
            >= minhash.threshold_percent
            * (sizes[query] + sizes[candidates] - intersection_sizes)
        )

    return are_similar
