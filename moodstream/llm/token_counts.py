"""Compute exact token counts for every text prefix, so budgeting and truncation need no re-encoding.

A BPE token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its
own text. A prefix's encoding therefore ends in the unique token that is compatible with the last token of the
preceding prefix, and its count is that prefix's count plus one. Counts can decrease as a prefix grows.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    exists,
    greatest,
    least,
    length,
    lit,
    sequence,
    substring,
    when,
)
from sentencepiece import SentencePieceProcessor

from moodstream.functions.arrays import bind
from moodstream.llm.batches import (
    FragmentCache,
    binary_array,
    raw_bytes,
    slice_text_batches,
)
from moodstream.llm.frames import select_id_and_text
from moodstream.llm.tokenizer_files import broadcast_tokenizer
from moodstream.session import distribute_package

COUNT_DTYPE = np.dtype(">i4")
STEP_DTYPE = np.dtype(np.int16)
SPACE_MARK = "▁"  # SentencePiece's space marker
BARRIER = "\x00"
MAX_TOKEN_CHARS = 32
COUNT_BATCH_BYTES = 2 << 20
CACHE_BYTES = 80 << 20
MAX_CACHED_PAIRS = 1 << 17


class PrefixTokenCounter:
    """Dynamic-programming token counter for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in range(processor.get_piece_size())
            if not any(check(token_id) for check in special_token_checks)
        }
        self._suffixes = {
            piece[start:] for piece in self._ids for start in range(len(piece))
        }
        self._barrier = processor.encode(BARRIER)
        self._require_plain_bpe()
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True
        for piece in self._ids:
            encoded = list(piece.encode())
            self._may_join[encoded[:-1], encoded[1:]] = True
        self._compatible = functools.lru_cache(MAX_CACHED_PAIRS)(self._encodes_apart)
        self._cache = FragmentCache(
            lambda fragments: map(self._steps, fragments), CACHE_BYTES
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts of each text's first 0, 1, 2 ... characters as a flat array, plus its offsets.

        Texts are split between bytes that are never adjacent within a token, so the result for a word is
        cached and reused wherever it recurs. The leading space added by the model represents the empty prefix.
        """
        prefixed_texts = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, SPACE_MARK, " "), ""
        )
        data, offsets = raw_bytes(prefixed_texts)
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        deltas, bounds = self._cache.apply(
            data, offsets, np.append(True, ~self._may_join.ravel()[byte_pairs])
        )
        deltas = deltas.view(STEP_DTYPE).astype(np.int32)
        bounds = bounds // STEP_DTYPE.itemsize
        deltas[bounds[1:-1]] -= np.add.reduceat(deltas, bounds[:-1])[:-1]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts[bounds[:-1]] = 0
        return counts.astype(COUNT_DTYPE), bounds

    def _steps(self, fragment: bytes) -> bytes:
        """Return the token count delta for each character of a fragment."""
        text = fragment.decode(errors="replace")
        ids = self._ids
        suffixes = self._suffixes
        is_compatible = self._compatible
        last_token, counts = [""], [0]
        for end in range(1, len(text) + 1):
            start = end - 1
            if text[start] not in ids:
                last_token.append("")
                counts.append(counts[start] + len(text[start].encode()))
                continue
            while start and text[start - 1 : end] in suffixes:
                start -= 1
            while not (
                (token := text[start:end]) in ids
                and is_compatible(last_token[start], token)
            ):
                start += 1
            last_token.append(token)
            counts.append(counts[start] + 1)
        return array(STEP_DTYPE.char, map(int.__sub__, counts[1:], counts)).tobytes()

    def _encodes_apart(self, prev_token: str, token: str) -> bool:
        """Check whether two tokens, concatenated, encode to the same pair. ``prev_token`` is empty at a boundary."""
        encoded_ids = self._library.encode(BARRIER + prev_token + token)[
            len(self._barrier) :
        ]
        return encoded_ids == [
            self._ids[piece] for piece in (prev_token, token) if piece
        ]

    def _require_plain_bpe(self) -> None:
        probe = " A  ﬁ\tb\n"
        preserves_text = self._library.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        if not (preserves_text and self._library.is_byte(self._barrier[-1])):
            raise ValueError(
                "Prefix counts need a BPE model with byte fallback that does not normalise text."
            )
        if max(map(len, self._ids)) > MAX_TOKEN_CHARS:
            raise ValueError(
                f"Prefix counts need tokens of at most {MAX_TOKEN_CHARS} characters."
            )


@functools.lru_cache(maxsize=1)
def counter_for(model: bytes) -> PrefixTokenCounter:
    """Return one counter per Python worker, so its cache is reused across tasks."""
    return PrefixTokenCounter(model)


def count_prefix_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id, n_bytes, prefix_counts`` for each row of ``docs(doc_id, text)``, without a shuffle.

    ``prefix_counts`` holds one big-endian 32-bit count for each prefix of 0, 1, 2 ... characters: the
    number of tokens the SentencePiece model produces for it, excluding BOS and EOS tokens. Store it
    and query it with ``total_tokens``, ``prefix_token_count`` and ``max_prefix_length``.

    Null text is treated as empty and has no tokens. Rows are processed independently, so duplicates and null
    ids are preserved, and empty input gives empty output. Texts are never truncated. Other columns are ignored
    regardless of their names.
    """
    distribute_package(docs.sparkSession)
    model = broadcast_tokenizer(docs.sparkSession, model_file)
    counter_for(
        model.value
    )  # Fail fast on the driver if the model is unsupported, rather than in every task.

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(model.value)
        for batch in slice_text_batches(batches, COUNT_BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "prefix_counts": binary_array(*counter.count(batch["text"])),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition, "doc_id long, n_bytes long, prefix_counts binary"
    )


def prefix_token_count(prefix_counts: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    index = greatest(lit(0), least(n_chars, _n_chars(prefix_counts))).cast("int")
    entry = substring(
        prefix_counts, index * COUNT_DTYPE.itemsize + 1, COUNT_DTYPE.itemsize
    )
    return conv(F.hex(entry), 16, 10).cast("long")


def total_tokens(prefix_counts: Column) -> Column:
    return prefix_token_count(prefix_counts, _n_chars(prefix_counts))


def max_prefix_length(prefix_counts: Column, budget: int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens, for use in truncation.

    Every longer prefix has a token boundary in any window of ``MAX_TOKEN_CHARS`` characters. Once that many
    consecutive prefixes exceed the budget, all later ones do too, so binary search can find the last that fits.
    """
    if budget < 0:
        raise ValueError("A budget cannot be negative.")

    def search(counts: Column) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            lookahead = sequence(
                position + stride, position + stride + MAX_TOKEN_CHARS - 1
            )
            fits = exists(
                lookahead, lambda n_chars: prefix_token_count(counts, n_chars) <= budget
            )
            return when(
                (position + stride <= _n_chars(counts)) & fits, position + stride
            ).otherwise(position)

        return aggregate(
            lit([1 << power for power in reversed(range(29))]), lit(0), advance
        )

    return when(
        total_tokens(prefix_counts) <= budget, _n_chars(prefix_counts)
    ).otherwise(bind(prefix_counts, search))


def _n_chars(prefix_counts: Column) -> Column:
    return (length(prefix_counts) / COUNT_DTYPE.itemsize - 1).cast("long")
