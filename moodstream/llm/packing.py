"""Pack documents into fixed-length training sequences using first-fit decreasing within random groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32, inline, lit, substring, transform

from moodstream.llm.batches import (
    binary_array,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slice_text_batches,
)
from moodstream.llm.encoding import TOKEN_ID_DTYPE, TextEncoder, encoder_for
from moodstream.llm.frames import group_count, select_id_and_text, hash_bucket
from moodstream.llm.tokenizer_files import broadcast_tokenizer
from moodstream.session import distribute_package

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
ENCODE_BATCH_BYTES = 4 << 20


class CapacityTree:
    """Tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._n_leaves = 1 << max(0, n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._n_leaves)

    def place(self, size: int) -> int:
        """Assign an item to the first bin with enough capacity and return the bin index, in O(log n) time."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"No bin has room for {size}.")
        while node < self._n_leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        bin_idx = node - self._n_leaves
        remaining[node] -= size
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_idx


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return the bin index of each item, placing the largest first. Ties keep their input order."""
    tree = CapacityTree(len(sizes), capacity)
    order = np.argsort(-np.asarray(sizes, np.int64), kind="stable")
    bins = np.empty(len(sizes), np.int64)
    bins[order] = [tree.place(size) for size in np.asarray(sizes)[order].tolist()]
    return bins


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise and pack ``docs(doc_id, text)``, returning one row per sequence.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a sequence are
    split, into full sequences plus a remainder. Documents are hashed into groups of about ``group_bytes``,
    regardless of source or length, and each group is packed independently after a single shuffle.

    ``token_ids`` holds ``n_tokens`` little-endian unsigned 32-bit ids, without padding. ``pieces`` lists the
    document spans in the sequence, ordered by ``offset``. The result is deterministic for the given rows and
    ``seed``, regardless of row order or partitioning. All other columns are ignored.

    Null text is treated as empty and produces only ``end_id``. Duplicate rows and null ids are preserved.
    Pieces of equal length are placed in order of id and text. Empty input produces no sequences.
    """
    text_df = select_id_and_text(docs)
    distribute_package(docs.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    group = hash_bucket(
        group_count(text_df, "text", group_bytes), lit(seed), "doc_id", "text"
    )

    def pack_group(key: tuple[pa.Scalar], group_docs: pa.Table) -> pa.Table:
        sorted_docs = group_docs.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        ).combine_chunks()
        encoded_batches = list(
            _encode_documents(
                sorted_docs, encoder_for(tokenizer_broadcast.value), end_id
            )
        )
        token_ids, doc_tokens = (
            np.concatenate(column) for column in zip(*encoded_batches)
        )
        return _build_sequences(
            sorted_docs["doc_id"].chunk(0),
            token_ids,
            doc_tokens,
            sequence_length,
            key[0].as_py() << 32,
        )

    return (
        text_df.withColumn("group", group)
        .groupBy("group")
        .applyInArrow(pack_group, SEQUENCE_SCHEMA)
    )


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the CRC-32 of the piece's token ids."""
    token_bytes = TOKEN_ID_DTYPE.itemsize

    def with_digest(piece: Column) -> Column:
        token_ids = substring(
            "token_ids",
            (piece.offset * token_bytes + 1).cast("int"),
            (piece.length * token_bytes).cast("int"),
        )
        return piece.withField("ids_crc32", crc32(token_ids))

    pieces_df = sequences.select(
        "sequence_id", inline(transform("pieces", with_digest))
    )
    return pieces_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _encode_documents(
    docs: pa.Table, encoder: TextEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated token ids and per-document token counts for each batch."""
    for batch in slice_text_batches(docs.to_batches(), ENCODE_BATCH_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        yield np.insert(token_ids, offsets[1:], end_id), np.diff(offsets) + 1


def _build_sequences(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    capacity: int,
    first_id: int,
) -> pa.Table:
    n_pieces = -(-doc_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    start = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)

    bins = first_fit_decreasing(length, capacity)
    order = np.lexsort((-length, bins))
    doc_idx, start, length, bins = (
        doc_idx[order],
        start[order],
        length[order],
        bins[order],
    )
    piece_bounds = np.append(run_starts(bins), len(bins))
    packed_offsets = sizes_to_offsets(length)
    token_bounds = packed_offsets[piece_bounds]

    source_offsets = (sizes_to_offsets(doc_tokens)[doc_idx] + start).tolist()
    packed_ids = np.concatenate(
        [
            token_ids[offset : offset + size]
            for offset, size in zip(source_offsets, length.tolist())
        ]
    )
    pieces = list_array(
        piece_bounds,
        doc_id=doc_ids.take(doc_idx),
        start=start,
        length=length,
        doc_tokens=doc_tokens[doc_idx],
        offset=packed_offsets[:-1] - token_bounds[bins],
    )
    return pa.table(
        {
            "sequence_id": first_id + np.arange(len(piece_bounds) - 1),
            "n_tokens": np.diff(token_bounds),
            "token_ids": binary_array(packed_ids, token_bounds),
            "pieces": pieces,
        }
    )
