from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from moodstream.llm import parcels, queries, repeated_spans
from moodstream.llm.prefix_free import Parser
from moodstream.session import distribute_package
from tests.llm import made_up


def expected_cuts(rows, match_bytes):
    """Yield the expected span removals by mapping every ``match_bytes``-byte substring to its earliest document."""
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen: dict[bytes, float] = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for offset in range(len(data) - match_bytes + 1):
            first_seen.setdefault(data[offset : offset + match_bytes], rank)
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - match_bytes + 1):
            if first_seen[data[offset : offset + match_bytes]] < rank:
                duplicate_mask[offset : offset + match_bytes] = b"\x01" * match_bytes
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def make_repetitive_rows():
    rng = random.Random(3)
    passage = made_up.generate_text(1, 40)
    rows = [
        (
            i,
            made_up.generate_text(i + 10, i % 9)
            + passage[i % 30 : 70 + 5 * i]
            + made_up.generate_text(i + 90, 8),
        )
        for i in range(40)
    ]
    rows += [
        (100 + i, "".join(rng.choices(["ab", "a", "\x00", "é" * 9, "b" * 20], k=40)))
        for i in range(30)
    ]
    digits = "".join(rng.choices("0123456789", k=200))
    rows += [
        (200, digits),
        (201, f"<{digits[:50]}>"),
        (202, f"<{digits[1:50]}>"),
        (203, digits[50:100] + digits[:50]),
    ]
    rows += [
        (210, "tail " + digits[::-1][:30]),
        (211, digits[::-1][30:60]),
        (212, digits[::-1][:60]),
        (199, "z" * 500),
    ]
    return [
        *rows,
        (220, "z" * 50),
        (221, "z" * 49),
        (5, passage),
        (-3, passage[100:]),
        *made_up.make_edge_case_rows(300),
    ]


@pytest.mark.parametrize(
    ("match_bytes", "chunk_bytes", "hot_trigger_count"),
    [(50, 1 << 20, 20_000), (50, 3000, 4), (12, 9000, 30), (90, 9000, 9)],
)
def test_removed_spans_match_brute_force(
    spark, match_bytes, chunk_bytes, hot_trigger_count
):
    rows = make_repetitive_rows()
    result_df = repeated_spans.remove_repeats(
        made_up.make_documents_df(spark, rows),
        match_bytes,
        chunk_bytes,
        hot_trigger_count,
    )
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        expected_cuts(rows, match_bytes)
    )


def test_removed_spans_match_brute_force_with_multi_hop_shuffle(spark):
    rows = make_repetitive_rows()
    result_df = repeated_spans.remove_repeats(
        made_up.make_documents_df(spark, rows), chunk_bytes=1500, fan_out=3
    )
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        expected_cuts(rows, 50)
    )


def test_shuffle_batches_per_hop_scale_linearly_with_partition_count(spark):
    def count_batches(n_partitions):
        exchange = parcels.Exchange(n_partitions, fan_out=4)
        partition_ids = np.arange(n_partitions)
        sent = pa.concat_tables(
            exchange.send(1000 * sender + partition_ids, partition_ids, sender)
            for sender in partition_ids
        )

        def validate_partition(key, batches):
            records, senders = parcels.receive(batches, np.int64)
            is_valid = (
                sorted(senders) == list(partition_ids)
                and (records == 1000 * senders + key[0].as_py()).all()
            )
            return pa.table({"n": [batches.num_rows], "is_right": [bool(is_valid)]})

        grouped_batches = exchange.deliver(spark.createDataFrame(sent), np.int64)
        actual = grouped_batches.applyInArrow(
            validate_partition, "n long, is_right boolean"
        ).collect()
        assert [row.is_right for row in actual] == [True] * n_partitions
        return sent.num_rows, sum(row.n for row in actual)

    distribute_package(spark)
    assert (count_batches(16), count_batches(64)) == ((64, 64), (256, 256))


def test_removes_full_spans_from_very_long_texts(spark):
    text = made_up.generate_text(1, 150_000)
    rows = [(1, text), (2, f"#{text}#"), (3, "q" * 300_000), (4, "q" * 200_000)]
    actual = repeated_spans.remove_repeats(
        made_up.make_documents_df(spark, rows), chunk_bytes=500_000
    ).collect()
    assert {row.doc_id: bytes(row.kept) for row in actual} == {
        1: text.encode(),
        2: b"##",
        3: b"q" * 300_000,
        4: b"",
    }


def test_each_suffix_meeting_min_length_belongs_to_one_phrase():
    data = np.frombuffer(made_up.generate_text(1, 3000).encode(), np.uint8)
    suffixes = (
        Parser(50).parse(data, np.array([0, 700, 730, len(data)])).single_suffixes()
    )
    assert sorted(suffixes.trigger - suffixes.nearest) == [
        *range(651),
        *range(730, len(data) - 49),
    ]


def test_removed_spans_match_brute_force_on_stored_documents(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in expected_cuts(rows, 50)
    )
    actual = queries.remove_repeated_spans(spark, data_dir).collect()
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(expected)


def test_handles_empty_input_and_null_text(spark):
    assert (
        repeated_spans.remove_repeats(made_up.make_documents_df(spark, [])).collect()
        == []
    )
    assert [
        tuple(row)
        for row in repeated_spans.remove_repeats(
            made_up.make_documents_df(spark, [(1, None)])
        ).collect()
    ] == [(1, 0, [], b"")]
