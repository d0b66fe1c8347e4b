from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodstream.llm import periodic_runs, queries
from moodstream.llm.suffix_index import NO_SUCCESSOR, SuffixIndex, WaveletTree
from tests.llm import made_up, plain


def generate_nested_repeats(rng, depth):
    """Generate nested repeats of words from a small alphabet, truncated at random offsets."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 8)[rng.randrange(len(unit)) : rng.randint(len(unit), 8 * len(unit))]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 31), min_size=1, max_size=12))
def test_range_successors_match_linear_scan(values):
    range_queries = [
        (low, high, bound)
        for high in range(len(values) + 1)
        for low in range(high + 1)
        for bound in range(34)
    ]
    actual = WaveletTree(np.array(values)).successors(*np.array(range_queries).T)
    assert actual.tolist() == [
        min(
            (value for value in values[low:high] if value >= bound),
            default=NO_SUCCESSOR,
        )
        for low, high, bound in range_queries
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2), max_size=60))
def test_suffix_array_is_sorted(inner_symbols):
    symbols = [0, *inner_symbols, 3]
    assert SuffixIndex(np.array(symbols)).suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_runs_match_brute_force_over_all_periods(spark):
    rng = random.Random(1)
    texts = [
        " ".join(word for _ in range(3) for word in generate_nested_repeats(rng, i % 4))
        for i in range(1500)
    ]
    texts += [
        " ".join(made_up.words(offset, offset) + made_up.words(period, period) * 4)
        for period in range(1, 40)
        for offset in (0, 1, 5)
    ]
    texts += [
        "a a a",
        "a a a",
        "a a a a a",
        "a A a a a a",
        "\ta\na\x0ba\x0ca\r a  a ",
        "a\xa0a a a a a a",
    ]
    rows = [*enumerate(texts), *made_up.make_edge_case_rows(5000)]
    runs_df = periodic_runs.find_runs(made_up.make_documents_df(spark, rows))

    def expected_row(doc_id, text):
        words = plain.split_words(text)
        return (
            doc_id,
            len(words),
            plain.runs(words),
            plain.collapsed(words, plain.runs(words)),
        )

    actual = [
        (doc_id, n_words, list(map(tuple, runs)), collapsed)
        for doc_id, n_words, runs, collapsed in runs_df.collect()
    ]
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        expected_row(*row) for row in rows
    )
    assert made_up.to_sorted_tuples(
        periodic_runs.run_digests(runs_df).collect()
    ) == made_up.to_sorted_tuples(
        (doc_id, *plain.run_digests(plain.split_words(text))) for doc_id, text in rows
    )


def test_finds_runs_in_very_long_texts_without_truncation(spark):
    unit = " ".join(f"w{i}" for i in range(50_001))
    rows = [(1, "la " * 400_000), (2, f"start {' '.join([unit] * 4)} w0 end")]
    actual = periodic_runs.find_runs(made_up.make_documents_df(spark, rows)).collect()
    assert {
        row.doc_id: (list(map(tuple, row.runs)), row.collapsed) for row in actual
    } == {
        1: ([(0, 400_000, 1)], "la"),
        2: ([(1, 200_005, 50_001)], f"start {unit} end"),
    }


def test_runs_match_reference_on_stored_documents(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    actual = periodic_runs.run_digests(periodic_runs.find_runs(docs_df)).collect()
    assert sorted(actual) == sorted(
        (row.doc_id, *plain.run_digests(plain.split_words(row.text)))
        for row in docs_df.collect()
    )


def test_applies_stricter_rules_and_rejects_looser_rules(spark):
    docs_df = made_up.make_documents_df(
        spark, [(1, "a b " * 4 + "c d " * 5 + "e " * 9)]
    )
    assert periodic_runs.find_runs(
        docs_df, periodic_runs.RunRule(10, 5)
    ).first().runs == [(8, 10, 2)]
    with pytest.raises(ValueError, match="four periods"):
        periodic_runs.RunRule(min_repeats=2)


def test_handles_empty_input_and_null_text(spark):
    assert periodic_runs.find_runs(made_up.make_documents_df(spark, [])).collect() == []
    assert periodic_runs.find_runs(
        made_up.make_documents_df(spark, [(1, None)])
    ).collect() == [(1, 0, [], "")]
