from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from moodstream.execution import create_local_df, scratch_tables
from moodstream.llm import linking, near_duplicates, queries
from moodstream.llm.components import connected_components
from moodstream.llm.linking import BlockSize
from moodstream.llm.minhash import MinHash
from tests.llm import made_up

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def expected_groups(rows, threshold_percent):
    """Group documents by exact Jaccard similarity, comparing all pairs that share a shingle."""
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    inverted_index = defaultdict(list)
    for i, (doc_id, doc_shingles) in enumerate(shingle_sets):
        for shingle in doc_shingles if doc_id is not None else ():
            inverted_index[shingle].append(i)
    pairs = [
        (shingle_sets[a], shingle_sets[b])
        for a, b in {
            pair
            for postings in inverted_index.values()
            for pair in combinations(postings, 2)
        }
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    group_ids = made_up.components(
        (doc_id for doc_id, _ in rows if doc_id is not None), edges
    )
    return made_up.to_sorted_tuples(
        (
            doc_id,
            len(doc_shingles),
            group_ids.get(doc_id),
            group_ids.get(doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    )


def test_connected_components_of_chains_stars_and_self_loops(spark):
    shuffled = random.Random(1).sample(range(100, 140), 40)
    edges = [*zip(range(40), range(1, 41)), *zip(shuffled, shuffled[1:]), (999, 999)]
    edges += [(300, node) for node in range(200, 230)]
    with scratch_tables(spark, "test") as store:
        actual = dict(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), store
            ).collect()
        )
    expected = made_up.components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_odd_sketches_estimate_high_similarities():
    minhash = MinHash(85)
    base = " ".join(made_up.words(1, 1000))
    texts = [
        base,
        *(
            made_up.replace_words(base, range(10, 1000, step), step)
            for step in range(40, 240, 5)
        ),
    ]
    sketches = minhash.odd_sketches(
        minhash.samples(minhash.shingle_sets(pa.array(texts)))
    )
    estimates = minhash.estimate(
        np.bitwise_count(sketches[1:] ^ sketches[0]).sum(axis=1)
    )
    exact = [
        len(shingles(base) & shingles(text)) / len(shingles(base) | shingles(text))
        for text in texts[1:]
    ]
    assert (
        np.abs(estimates - exact).mean() < 0.025 and 0.6 < minhash.min_estimate < 0.85
    )


def test_groups_match_reference_when_buckets_are_split_into_small_blocks(spark):
    rng = random.Random(2)
    base = " ".join(made_up.words(1, 150))
    near_threshold = [
        made_up.replace_words(base, rng.sample(range(150), 1 + i % 4), i)
        for i in range(40)
    ]
    dissimilar_text = made_up.replace_words(base, range(20, 150, 25))
    isolated_cluster = [
        made_up.replace_words(dissimilar_text, [i], 77) for i in range(5)
    ]
    sliding_windows = [
        " ".join(made_up.words(3, 260)[start : start + 150])
        for start in range(0, 100, 10)
    ]
    # Sharing 17 of 20 shingles is exactly the 85% threshold; 16 of 19 is just below it.
    boundary_cases = [
        " ".join(made_up.words(seed, n))
        for seed, n in ((4, 24), (4, 21), (5, 23), (5, 20))
    ]
    texts = [
        *near_threshold,
        *isolated_cluster,
        *sliding_windows,
        *boundary_cases,
        "A b",
        "a\tB ",
        "a b c",
        "É b",
        "é b",
        base.upper(),
    ]
    rng.shuffle(texts)
    long_text = made_up.generate_text(6, 60_000)
    rows = [
        *enumerate(texts),
        *made_up.make_edge_case_rows(100),
        (200, None),
        (201, long_text),
        (202, long_text + " more"),
    ]
    rows += [(300, sliding_windows[0]), (300, "a b c")]
    groups_df = near_duplicates.find_duplicate_groups(
        made_up.make_documents_df(spark, rows), MinHash(85), BlockSize(6), BlockSize(7)
    )
    assert made_up.to_sorted_tuples(groups_df.collect()) == expected_groups(rows, 85)


def test_shuffle_scales_linearly_for_large_cluster_with_leading_outlier(
    spark, monkeypatch
):
    base = " ".join(made_up.words(1, 200))
    original_span_tiles = linking._span_tiles
    shuffle_counts = Counter()

    def spy_span_tiles(tiles_df, payloads_df, comparison):
        if dict(payloads_df.dtypes)["payload"] == "string":
            shuffle_counts[n_copies] += tiles_df.count()
        return original_span_tiles(tiles_df, payloads_df, comparison)

    monkeypatch.setattr(linking, "_span_tiles", spy_span_tiles)
    for n_copies in (150, 300):
        copies = [
            made_up.replace_words(base, [100 + i % 100], i) for i in range(n_copies)
        ]
        rows = list(enumerate([made_up.replace_words(base, [10, 30, 50]), *copies]))
        groups_df = near_duplicates.find_duplicate_groups(
            made_up.make_documents_df(spark, rows),
            MinHash(86),
            text_block=BlockSize(10),
        )
        assert made_up.to_sorted_tuples(groups_df.collect()) == expected_groups(
            rows, 86
        )
        assert groups_df.filter("kept").count() == 2
    assert (
        300 < shuffle_counts[300] <= 2.1 * shuffle_counts[150]
        and shuffle_counts[300] < 4 * 300
    )


def test_drop_near_duplicates_accepts_int_ids(spark):
    rows = [
        (1, made_up.generate_text(1, 30)),
        (2, made_up.generate_text(1, 30)),
        (3, "b"),
        (3, "a"),
        (None, "a"),
        (None, "a"),
    ]
    actual = near_duplicates.drop_near_duplicates(
        create_local_df(spark, rows, "doc_id int, text string")
    ).collect()
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        [rows[0], *rows[3:]]
    )


def test_groups_match_reference_on_stored_documents(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert made_up.to_sorted_tuples(
        queries.group_near_duplicates(spark, data_dir).collect()
    ) == expected_groups(rows, 85)


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicates.find_duplicate_groups(
            made_up.make_documents_df(spark, [])
        ).collect()
        == []
    )
