from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from moodstream.execution import create_local_df, materialize
from moodstream.llm import line_buckets, line_dedup, line_similarity, queries, simhash
from moodstream.llm.line_similarity import LineSimilarity
from tests.llm import made_up


def normalise(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def simhashes(spark, lines):
    """Compute a reference 128-bit SimHash for each line, one bit at a time."""
    words_by_line = {line: set(re.sub("[0-9]+", "0", line).split()) for line in lines}
    words_df = create_local_df(
        spark, [(word,) for word in set().union(*words_by_line.values())], "word string"
    )
    hash_rows = words_df.select(
        "word", *(xxhash64(lit(half), "word") for half in range(2))
    ).collect()
    word_hashes = {
        word: low % 2**64 | high % 2**64 << 64 for word, low, high in hash_rows
    }

    def majority_vote(words, bit):
        return sum(1 if word_hashes[word] >> bit & 1 else -1 for word in words) > 0

    return {
        line: sum(majority_vote(words, bit) << bit for bit in range(128))
        for line, words in words_by_line.items()
    }


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right, 1):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j] + 1,
                    prev_row[j - 1] + (left_item != right_item),
                )
            )
    return row[-1]


def expected_texts(spark, rows, max_bits=24, percent=15, twin_bits=3):
    """Return each document's deduplicated text by comparing all pairs of distinct lines."""
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.split("\n")):
            first_seen.setdefault(normalise(line), (doc_id, line_number))
    first_seen.pop("", None)
    hashes = simhashes(spark, first_seen)

    def are_similar(left, right):
        limit = percent * max(len(left), len(right))
        return (
            100 * (Counter(left) - Counter(right)).total() <= limit
            and 100 * edit_distance(left, right) <= limit
        )

    def are_near_duplicates(left, right):
        if (hamming_distance := (hashes[left] ^ hashes[right]).bit_count()) > max_bits:
            return False
        words = left.split(), right.split()
        if are_similar(*words):
            return True
        compare_chars = hamming_distance <= twin_bits or (
            max(map(len, words)) > 1 and edit_distance(*words) == 1
        )
        return compare_chars and are_similar(left, right)

    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if are_near_duplicates(a, b)
    ]
    retained = set(made_up.components(first_seen.values(), edges).values())
    assert len(retained) < len(first_seen) - 20
    return {
        doc_id: "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) in retained or not normalise(line)
        )
        for doc_id, text in rows
    }


def test_dedup_matches_brute_force_with_small_slices(spark):
    rng, base = random.Random(1), made_up.words(1, 24)

    def make_variant(words):
        pos = rng.randrange(len(words))
        return " ".join([*words[:pos], rng.choice("abcdefgh"), *words[pos:]])

    # Permutations of the same words share a SimHash but have a large edit distance.
    orderings = [base, base[::-1], base[12:] + base[:12], sorted(base)]
    lines = [make_variant(orderings[i % 4]) for i in range(48)] + [
        made_up.generate_text(i, 12) for i in range(20, 50)
    ] * 2
    lines += [f"Posted on day {day} of 2024 by the editors" for day in range(12)]
    lines += ["", "***", "HELLO,  World!", "hello world"]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]
    actual = line_dedup.deduplicate_lines(
        made_up.make_documents_df(spark, rows), slice_rows=5
    ).collect()
    assert {row.doc_id: row.text for row in actual} == expected_texts(spark, rows)


def apply_edits(rng, items, n_edits, new_items):
    """Return a copy of ``items`` with edits spaced evenly to change as many n-grams as possible."""
    items, edit_types = list(items), rng.choice(["r", "a", "d", "rad"])
    for pos in reversed(
        [(2 * i + 1) * len(items) // (2 * n_edits) for i in range(n_edits)]
    ):
        edit_type = rng.choice(edit_types)
        items[pos : pos + (edit_type != "a")] = (
            [] if edit_type == "d" else [rng.choice(new_items)]
        )
    return items


@pytest.mark.parametrize(("max_bits", "percent"), [(24, 15), (128, 40)])
def test_detects_duplicates_up_to_word_edit_threshold(spark, max_bits, percent):
    rng, rows = random.Random(2), []
    for seed, length in enumerate(
        [6, 7, 8, 12, 13, 14, 17, 19, 20, 21, 27, 34, 40] * 6
    ):
        words = made_up.words(seed, length)
        n_edits = length * percent // 100 + (seed % 4 == 0)
        # Use long new words so that the n-grams containing them rank first.
        edited = apply_edits(
            rng, words, n_edits, [letter * 20 for letter in "abcdefgh"]
        )
        rows += [(seed, " ".join(words)), (1000 + seed, " ".join(edited))]
    result_df = line_dedup.deduplicate_lines(
        made_up.make_documents_df(spark, rows), LineSimilarity(max_bits, percent)
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == expected_texts(
        spark, rows, max_bits, percent
    )


def test_deduplicates_short_lines_differing_by_one_number(spark):
    lines = [
        "Copyright 2023 Example Inc",
        "Copyright 2024 Example Inc",
        "Page 9 of 120",
        "Page 10 of 120",
    ]
    lines += ["No 1", "No 2", "Seen 1041 times", "Seen 1052 times"]
    actual = line_dedup.deduplicate_lines(
        made_up.make_documents_df(spark, list(enumerate(lines)))
    ).collect()
    assert sorted(row.doc_id for row in actual if row.n_removed_lines) == [1, 3, 7]


@pytest.mark.parametrize("max_bits", [24, 128])
def test_detects_short_duplicates_up_to_character_edit_threshold(spark, max_bits):
    rng, rows = random.Random(3), []
    for seed in range(120):
        line = " ".join(made_up.words(seed, 1 + seed % 6))
        n_edits = len(line) * 15 // 100 + (seed % 5 == 0) if max_bits == 128 else 1
        rows += [
            (seed, line),
            (1000 + seed, "".join(apply_edits(rng, line, n_edits, "xyé漢𐐨 "))),
        ]
    result_df = line_dedup.deduplicate_lines(
        made_up.make_documents_df(spark, rows),
        LineSimilarity(max_bits, twin_bits=max_bits),
    )
    expected = expected_texts(spark, rows, max_bits, twin_bits=max_bits)
    assert {row.doc_id: row.text for row in result_df.collect()} == expected


@pytest.mark.parametrize("slice_rows", [2, 256])
def test_dense_clusters_match_brute_force_with_and_without_bucket_splitting(
    spark, slice_rows
):
    rng, lines = random.Random(4), []
    for seed in range(60):
        base = made_up.words(seed, 1 + seed % 30)
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randint(1, 1 + len(base) // 6)):
                pos = rng.randrange(len(words) + 1)
                new_words = rng.choice(
                    [
                        [],
                        ["ba"],
                        [str(rng.randrange(200))],
                        [f"{word}s" for word in words[pos:][:1]],
                    ]
                )
                words[pos : pos + rng.randrange(2)] = new_words
            lines.append(" ".join(words))
    rng.shuffle(lines)
    rows = list(enumerate(lines))
    result_df = line_dedup.deduplicate_lines(
        made_up.make_documents_df(spark, rows), slice_rows=slice_rows
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == expected_texts(
        spark, rows
    )


def test_deduplicates_lines_differing_by_three_numbers_at_every_length(spark):
    dates = ("2023 11 28", "2024 12 29")
    lines = [
        f"{' '.join(made_up.words(n, n))} updated {date}"
        for date in dates
        for n in range(2, 20)
    ]
    actual = line_dedup.deduplicate_lines(
        made_up.make_documents_df(spark, list(enumerate(lines)))
    ).collect()
    assert sorted(row.doc_id for row in actual if row.n_removed_lines) == list(
        range(18, 36)
    )


def test_large_clusters_and_shared_quotations_avoid_pairwise_comparison(
    spark, monkeypatch
):
    base = made_up.generate_text(1, 12)
    passage = made_up.generate_text(2, 20)
    n_copies = 1500
    variants = [made_up.replace_words(base, [i % 12], i) for i in range(n_copies)]
    outliers = [
        made_up.replace_words(base, [i % 3, 4], i)
        for i in range(n_copies, 2 * n_copies)
    ]
    quotations = [
        f"{made_up.generate_text(i, 10)} {passage}" for i in range(10, 10 + n_copies)
    ]
    original_remaining_pairs = line_dedup._BucketSearch.remaining_pairs
    pair_counts = []

    def spy_remaining_pairs(search, members_df):
        pair_counts.append(
            members_df.filter(col("component") != col("main"))
            .agg(F.sum("size"))
            .first()[0]
            or 0
        )
        return original_remaining_pairs(search, members_df)

    monkeypatch.setattr(
        line_dedup._BucketSearch, "remaining_pairs", spy_remaining_pairs
    )
    docs_df = made_up.make_documents_df(
        spark, list(enumerate([base, base, *variants, *outliers, *quotations]))
    )
    result_df = line_dedup.deduplicate_lines(
        docs_df, LineSimilarity(max_differing_bits=128), slice_rows=32
    )
    duplicate_ids = {row.doc_id for row in result_df.collect() if row.n_removed_lines}
    assert (
        set(range(1, n_copies + 2)) <= duplicate_ids <= set(range(1, 2 * n_copies + 2))
    )
    assert pair_counts[0] < 20 * docs_df.count()


def test_prunes_false_positive_candidates_before_leader_selection(spark, monkeypatch):
    lines = [
        f"{made_up.generate_text(i % 20, 6)} {made_up.generate_text(100 + i, 24)}"
        for i in range(400)
    ]
    lines.append(made_up.replace_words(lines[0], [20]))
    original_followers = line_dedup._followers
    line_counts = []

    def spy_followers(members_df):
        line_counts.append(members_df.select("line").distinct().count())
        return original_followers(members_df)

    monkeypatch.setattr(line_dedup, "_followers", spy_followers)
    actual = line_dedup.deduplicate_lines(
        made_up.make_documents_df(spark, list(enumerate(lines)))
    ).collect()
    assert [row.doc_id for row in actual if row.n_removed_lines] == [
        400
    ] and line_counts == [2]


def test_assigns_each_non_hot_bucket_to_exactly_one_pass(spark):
    shared_df = spark.range(300).selectExpr(
        "id % 50 AS bucket", "id AS line", "id % 50 = 7 AS is_crowded"
    )
    pass_counts = [
        Counter(row.bucket for row in df.collect())
        for df in line_dedup._split_into_passes(shared_df, 3)
    ]
    assert all(pass_counts) and sorted(
        item for counts in pass_counts for item in counts.items()
    ) == [(bucket, 6) for bucket in range(50) if bucket != 7]


def test_bucket_keys_are_shuffled_once(spark):
    texts = [
        made_up.generate_text(1, 12),
        made_up.replace_words(made_up.generate_text(1, 12), [0]),
        made_up.generate_text(2, 12),
    ]
    lines_df = materialize(
        line_dedup.distinct_lines(
            made_up.make_documents_df(spark, list(enumerate(texts)))
        ),
        "lines",
    )
    buckets_df = line_buckets.assign_buckets(
        lines_df, materialize(simhash.simhashes(lines_df), "hashes"), LineSimilarity()
    )
    bucket_sizes = Counter(row.bucket for row in buckets_df.collect())
    hot_key = min(bucket_sizes, key=bucket_sizes.get)
    shared_df = line_dedup._shared(
        buckets_df,
        materialize(create_local_df(spark, [(hot_key,)], "bucket long"), "crowded"),
    )
    actual = Counter((row.bucket, row.is_crowded) for row in shared_df.collect())
    assert actual == {
        (key, key == hot_key): n
        for key, n in bucket_sizes.items()
        if n > 1 or key == hot_key
    }
    plan = (
        shared_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert re.search(r"ReusedExchange \[slot", plan), plan


def test_dedup_matches_brute_force_on_stored_documents(spark, data_dir):
    small_data_dir = str(Path(data_dir).with_name("sf0.001"))
    rows = [
        (row.doc_id, row.text)
        for row in queries.read_table(spark, small_data_dir, "documents").collect()
    ]
    actual = queries.remove_repeated_lines(spark, small_data_dir).collect()
    assert {row.doc_id: row.text for row in actual} == expected_texts(spark, rows)


def test_drops_heavily_trimmed_documents_and_keeps_unchanged_ones(spark):
    shared_text = made_up.generate_text(1, 40)
    rows = [
        (doc_id, f"{shared_text}\n{made_up.generate_text(doc_id, n_words)}")
        for doc_id, n_words in ((2, 20), (3, 55), (4, 100))
    ]
    rows += [(1, shared_text), (5, None)]
    actual = line_dedup.drop_repeated_lines(
        made_up.make_documents_df(spark, rows), min_words=50, max_lost_percent=35
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        1: shared_text,
        4: made_up.generate_text(4, 100),
        5: None,
    }


def test_simhash_counts_each_distinct_word_once_at_any_line_length(spark):
    lines = [" ".join(made_up.words(n, n)) for n in (1, 2, 127, 128, 300, 5000)] + [
        "ba de " * 500 + "fi 12 345"
    ]
    rows = [(i, line, len(line.split())) for i, line in enumerate(lines)]
    hash_rows = simhash.simhashes(
        create_local_df(spark, rows, "line long, plain string, n_words int")
    ).collect()
    hashes = {
        lines[i]: low % 2**64 | high % 2**64 << 64 for i, (low, high) in hash_rows
    }
    assert hashes == simhashes(spark, lines)


def test_simhash_preaggregates_long_lines_before_widening_counters(spark, monkeypatch):
    original_widened = simhash._widened
    vote_counts = []

    def spy_widened(partial_sums_df):
        vote_counts.extend(row.n_votes for row in partial_sums_df.collect())
        return original_widened(partial_sums_df)

    monkeypatch.setattr(simhash, "_widened", spy_widened)
    line = " ".join(
        "".join(letters) for letters in combinations("abcdefghijklmnopqrstuvwxy", 2)
    )
    lines_df = create_local_df(
        spark, [(1, line, 300)], "line long, plain string, n_words int"
    )
    [(_, (low, high))] = simhash.simhashes(lines_df).collect()
    assert sorted(vote_counts) == [46, 127, 127] and {
        line: low % 2**64 | high % 2**64 << 64
    } == simhashes(spark, [line])


def test_chunked_edit_distance_check_matches_full_edit_distance(spark):
    base = " ".join(made_up.words(2, 200))[:1000]
    variants = [base[n:] for n in (10, 150, 151)] + [
        base[:400] + "#" * n + base[400 + n :] for n in (5, 150, 151)
    ]
    pairs_df = create_local_df(
        spark, [(base, variant) for variant in variants], "one string, other string"
    )
    is_within_limit = line_similarity.within_edit_distance(
        col("one"), col("other"), lit(150)
    )
    assert [row[0] for row in pairs_df.select(is_within_limit).collect()] == [
        True,
        True,
        False,
    ] * 2


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = made_up.generate_text(1, 20_000, line_words=20_000)
    shared_line = "This line is in several texts."
    rows = [
        (None, "Without an id.\n\n---"),
        (1, None),
        (2, ""),
        (
            3,
            f"{shared_line}\n\n---\nİstanbul TITLE\n{shared_line.upper()}\nwithout an ID",
        ),
        (4, f"Own line.\n{shared_line}"),
        (4, f"Own line.\n{shared_line}"),
        (4, "Another text under the same id."),
        (5, shared_line),
        (6, long_line),
        (7, f"{made_up.replace_words(long_line, [5, 9000])}\nİstanbul title\nThe end."),
    ]
    docs_df = made_up.make_documents_df(spark, rows)
    result_rows = line_dedup.deduplicate_lines(docs_df).collect()
    assert all(map(made_up.keeps_clashing_columns, result_rows))
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in result_rows
    ]
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        [
            (None, "Without an id.\n\n---", 3, 0),
            (1, None, 0, 0),
            (2, "", 1, 0),
            (3, f"{shared_line}\n\n---\nİstanbul TITLE", 6, 2),
            (4, "Own line.", 2, 1),
            (4, "Own line.", 2, 1),
            (4, "Another text under the same id.", 1, 0),
            (5, "", 1, 1),
            (6, long_line, 1, 0),
            (7, "The end.", 3, 2),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        line_dedup.deduplicate_lines(made_up.make_documents_df(spark, [])).collect()
        == []
    )
