"""Exact substring deduplication across documents, using suffix arrays over a prefix-free parse.

Documents are hash-partitioned into chunks. Chunks and buckets then exchange record batches in two stages:

1. Chunks count their triggers, and buckets report which occur more than once. Only phrases that end with
   such a trigger can be part of a repeat, so unique text is never sorted.
2. Chunks send those phrases to their trigger's bucket, which sorts their suffixes into corpus order and
   reports which of them start a repeat.

Each chunk sends a trigger once, and a phrase only for its first document, so duplicates do not overload a bucket.
To avoid skew, suffixes of a hot trigger (one too frequent for a single bucket) are partitioned by content instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from moodstream.execution import materialize
from moodstream.llm.batches import (
    binary_array,
    list_array,
    mix64,
    odd_multipliers,
    sizes_to_offsets,
    raw_bytes,
    run_starts,
)
from moodstream.llm.frames import group_count, select_id_and_text, hash_bucket
from moodstream.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, Exchange, receive
from moodstream.llm.prefix_free import Parse, Parser, deduplicate_records
from moodstream.session import distribute_package

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
TRIGGER_DTYPE = np.dtype([("hash", np.uint32), ("count", np.uint16)])
REPEAT_DTYPE = np.dtype([("trigger", np.uint32), ("suffixes", np.uint32)])
MAX_COUNT = np.iinfo(np.uint16).max
MAX_DOC_ID = np.iinfo(np.int64).max
SORTED_PHRASES = 1 << 14


def remove_repeats(
    docs: DataFrame,
    match_bytes: int = 50,
    chunk_bytes: int = 4 << 20,
    hot_trigger_count: int = 20_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove repeated spans and return ``doc_id, n_bytes, removed, kept`` for each row of ``docs(doc_id, text)``.

    A byte is removed if it is in a substring of length ``match_bytes`` that also occurs in a document with a smaller
    id. Substrings are compared byte for byte on the original UTF-8 text. ``removed`` lists the maximal
    ``[start, end)`` byte ranges and ``kept`` is the remainder; it is binary because a range may end inside a
    character. The other arguments limit memory and rows per task, and do not affect the result.

    Null text is treated as empty. Repeats within one document or between rows with the same id are retained, and
    duplicate rows get identical results. A null id is treated as the largest id. Long texts are searched in full
    within a single chunk. Other columns are ignored regardless of their names. Empty input yields empty output.
    """
    distribute_package(docs.sparkSession)
    exchange = Exchange(
        group_count(select_id_and_text(docs), "text", chunk_bytes), fan_out
    )
    job = _SpanDedupJob(
        Parser(match_bytes), exchange, min(hot_trigger_count, MAX_COUNT)
    )

    def group_by_chunk() -> GroupedData:
        return (
            select_id_and_text(docs)
            .withColumn("chunk", hash_bucket(job.n_buckets, "doc_id", "text"))
            .groupBy("chunk")
        )

    def map_chunks(
        func: Callable, messages_df: DataFrame, dtype: np.dtype, schema: str
    ) -> DataFrame:
        cogrouped = group_by_chunk().cogroup(exchange.deliver(messages_df, dtype))
        return cogrouped.applyInArrow(
            lambda key, rows, messages: func(key[0].as_py(), _Chunk(rows), messages),
            schema,
        )

    def map_buckets(
        func: Callable, messages_df: DataFrame, dtype: np.dtype
    ) -> DataFrame:
        return exchange.deliver(messages_df, dtype).applyInArrow(
            lambda key, messages: func(key[0].as_py(), messages), MESSAGE_SCHEMA
        )

    triggers_df = group_by_chunk().applyInArrow(
        lambda key, rows: job.send_triggers(key[0].as_py(), _Chunk(rows)),
        MESSAGE_SCHEMA,
    )
    repeated_triggers_df = materialize(
        map_buckets(job.find_repeated_triggers, triggers_df, TRIGGER_DTYPE),
        "repeated-triggers",
    )
    phrases_df = map_chunks(
        job.send_phrases, repeated_triggers_df, TRIGGER_DTYPE, MESSAGE_SCHEMA
    )
    return map_chunks(
        job.cut,
        map_buckets(job.find_repeats, phrases_df, job.sent_phrase),
        REPEAT_DTYPE,
        RESULT_SCHEMA,
    )


class _Chunk:
    """A chunk's concatenated documents, sorted so that their order is the same in every pass."""

    def __init__(self, rows: pa.Table):
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = sorted_rows["doc_id"].combine_chunks()
        self.data, self.offsets = raw_bytes(sorted_rows["text"].combine_chunks())


@dataclass(frozen=True)
class _SpanDedupJob:
    parser: Parser
    exchange: Exchange
    hot_count: int

    @property
    def n_buckets(self) -> int:
        return self.exchange.n_parties

    @cached_property
    def sent_phrase(self) -> np.dtype:
        fields = [("slice", np.uint16), ("doc_id", np.int64), ("trigger", np.uint32)]
        return np.dtype([*fields, ("phrase", self.parser.phrase_type)])

    def send_triggers(self, chunk_id: int, chunk: _Chunk) -> pa.Table:
        keys = np.sort(
            self._trigger_keys(chunk, self.parser.parse(chunk.data, chunk.offsets))
        )
        starts = run_starts(keys)
        records = np.zeros(len(starts), TRIGGER_DTYPE)
        records["hash"], records["count"] = keys[starts], np.minimum(
            np.diff(np.append(starts, len(keys))), MAX_COUNT
        )
        return self.exchange.send(records, keys[starts] >> 32, chunk_id)

    def find_repeated_triggers(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        """Report repeated triggers to their senders. Hash collisions only cause some unnecessary phrase sorting."""
        records, senders = receive(messages, TRIGGER_DTYPE)
        group_ids = np.unique(records["hash"], return_inverse=True)[1]
        records["count"] = np.minimum(
            np.bincount(group_ids, records["count"]), MAX_COUNT
        )[group_ids]
        is_repeated = records["count"] > 1
        return self.exchange.send(records[is_repeated], senders[is_repeated], bucket_id)

    def send_phrases(
        self, chunk_id: int, chunk: _Chunk, messages: pa.Table
    ) -> pa.Table:
        parse = self.parser.parse(chunk.data, chunk.offsets)
        keys = self._trigger_keys(chunk, parse)
        counts = _look_up_counts(keys, messages)
        regular_idx = np.flatnonzero((counts > 1) & (counts < self.hot_count))
        hot_idx = np.flatnonzero((counts > 1) & (counts >= self.hot_count))
        outgoing = [
            self._phrase_messages(
                chunk,
                parse.take(regular_idx),
                mix64(keys[regular_idx].view(np.uint64)),
                chunk_id,
            )
        ]
        for start in range(0, len(hot_idx), SORTED_PHRASES):
            hot_suffixes = parse.take(
                hot_idx[start : start + SORTED_PHRASES]
            ).single_suffixes()
            outgoing.append(self._phrase_messages(chunk, hot_suffixes, None, chunk_id))
        return pa.concat_tables(outgoing)

    def find_repeats(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        if bucket_id < 0:
            return self.exchange.send(*receive(messages, REPEAT_DTYPE), bucket_id)
        records, senders = receive(messages, self.sent_phrase)
        repeats = np.zeros(len(records), REPEAT_DTYPE)
        repeats["trigger"] = records["trigger"]
        slice_ids = records["slice"] % -(-len(records) // SORTED_PHRASES)
        for idx in (
            np.flatnonzero(slice_ids == slice_id) for slice_id in np.unique(slice_ids)
        ):
            repeats["suffixes"][idx] = self.parser.repeated_suffixes(
                records["phrase"][idx], records["doc_id"][idx]
            )
        has_repeats = repeats["suffixes"] > 0
        return self.exchange.send(repeats[has_repeats], senders[has_repeats], bucket_id)

    def cut(self, _: int, chunk: _Chunk, messages: pa.Table) -> pa.Table:
        repeats = receive(messages, REPEAT_DTYPE)[0]
        is_repeat_start = np.zeros(len(chunk.data), bool)
        for distance in range(self.parser.gap):
            is_repeat_start[
                repeats["trigger"][repeats["suffixes"] & np.uint32(1 << distance) > 0]
                - distance
            ] = True
        starts = np.flatnonzero(is_repeat_start)
        doc_idx = np.searchsorted(chunk.offsets, starts, side="right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > self.parser.match_bytes) | (
            np.diff(doc_idx) > 0
        )
        low = starts[is_boundary[:-1]]
        high = starts[is_boundary[1:]] + self.parser.match_bytes
        doc_idx = doc_idx[is_boundary[:-1]]

        edges = np.concatenate(
            ([0], np.column_stack((low, high)).ravel(), [len(chunk.data)])
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        span_bounds = np.searchsorted(doc_idx, np.arange(len(chunk.offsets)))
        doc_starts = chunk.offsets[doc_idx]
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_bytes": np.diff(chunk.offsets),
                "removed": list_array(
                    span_bounds, start=low - doc_starts, end=high - doc_starts
                ),
                "kept": binary_array(
                    chunk.data[keep_mask],
                    chunk.offsets - sizes_to_offsets(high - low)[span_bounds],
                ),
            }
        )

    def _trigger_keys(self, chunk: _Chunk, parse: Parse) -> np.ndarray:
        """Return a 64-bit key per trigger: the bucket id in the high half and 32 other hash bits in the low half."""
        hashes = self.parser.trigger_hashes(chunk.data, parse)
        bucket_ids = (hashes >> np.uint64(32)) % np.uint64(self.n_buckets)
        return ((bucket_ids << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))).view(
            np.int64
        )

    def _phrase_messages(
        self,
        chunk: _Chunk,
        parse: Parse,
        routing_keys: np.ndarray | None,
        chunk_id: int,
    ) -> pa.Table:
        """Send phrases by routing key, or by content hash if no keys are given.

        Duplicates within the chunk are resolved locally and routed back to it through a dedicated bucket with a
        negative id.
        """
        records = np.zeros(len(parse.trigger), self.sent_phrase)
        records["doc_id"] = chunk.doc_ids.fill_null(MAX_DOC_ID).to_numpy()[
            parse.document
        ]
        records["trigger"], records["phrase"] = parse.trigger, self.parser.phrases(
            chunk.data, parse
        )
        _, group_ids, first_doc_ids = deduplicate_records(
            records["phrase"], records["doc_id"]
        )
        is_first = records["doc_id"] == first_doc_ids[group_ids]

        local_repeats = np.zeros(np.count_nonzero(~is_first), REPEAT_DTYPE)
        local_repeats["trigger"] = parse.trigger[~is_first]
        local_repeats["suffixes"] = (2 << parse.farthest[~is_first]) - (
            1 << parse.nearest[~is_first]
        )
        records = records[is_first]
        routing_keys = (
            _content_hashes(records["phrase"]["context"])
            if routing_keys is None
            else routing_keys[is_first]
        )
        records["slice"] = routing_keys >> np.uint64(48)
        outgoing = self.exchange.send(
            records,
            (routing_keys % np.uint64(self.n_buckets)).astype(np.int64),
            chunk_id,
        )
        return pa.concat_tables(
            [
                outgoing,
                self.exchange.send(
                    local_repeats, np.full(len(local_repeats), -1 - chunk_id), chunk_id
                ),
            ]
        )


def _content_hashes(contexts: np.ndarray) -> np.ndarray:
    return mix64(
        sum(
            column * factor
            for column, factor in zip(contexts.T, odd_multipliers(contexts.shape[1]))
        )
    )


def _look_up_counts(keys: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Return the count reported by the buckets for each trigger key, or 0 if none was reported."""
    records, bucket_ids = receive(messages, TRIGGER_DTYPE)
    reported_keys = (bucket_ids << 32) | records["hash"]
    order = np.argsort(reported_keys)
    reported_keys = np.append(reported_keys[order], MAX_DOC_ID)
    counts = np.append(records["count"][order], 0)
    idx = np.searchsorted(reported_keys, keys)
    return np.where(reported_keys[idx] == keys, counts[idx], 0)
