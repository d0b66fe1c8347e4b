from __future__ import annotations

from itertools import combinations

import regex

from moodstream.execution import create_local_df
from moodstream.llm import decontamination, queries
from moodstream.llm.decontamination import SpacedSeeds
from tests.llm import made_up


def reference_words(text):
    words = regex.findall(
        r"[\p{Han}\p{Hiragana}]|[^ \t-\r\p{Han}\p{Hiragana}]+", text or ""
    )
    stripped = (regex.sub(r"[^\p{L}\p{M}\p{N}]", "", word.lower()) for word in words)
    return [word for word in stripped if word]


def expected_overlaps(rows, items, seeds=SpacedSeeds()):
    """Find overlaps by comparing every document window with every benchmark item window."""
    best_matches = {}
    for item_id, item in ((key, reference_words(text)) for key, text in items):
        width = min(len(item), seeds.window_words)
        for doc_id, words in (
            (key, reference_words(text)) for key, text in rows if key is not None
        ):
            for start in range(len(words) - width + 1 if width else 0):
                window = words[start : start + width]
                mismatches = min(
                    sum(map(str.__ne__, window, item[i:]))
                    for i in range(len(item) - width + 1)
                )
                if mismatches * seeds.window_words <= seeds.max_substitutions * width:
                    key = doc_id, start, start + width
                    best_matches[key] = min(
                        best_matches.get(key, (99, 0)), (mismatches, item_id)
                    )
    return sorted(
        (*key, item_id, mismatches)
        for key, (mismatches, item_id) in best_matches.items()
    )


def make_benchmark_df(spark, items):
    return made_up.with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def test_overlaps_match_brute_force_reference(spark):
    # Insert synthetic benchmark items into synthetic prose, with word substitutions.
    window, long_item, short, shorter, tiny = (
        " ".join(made_up.words(n, n)) for n in (13, 40, 10, 7, 4)
    )
    items = [
        (1, window),
        (2, long_item),
        (3, short),
        (4, shorter),
        (5, tiny),
        (6, None),
        (7, window),
        (7, window),
    ]
    passages = [
        made_up.replace_words(window, pair) for pair in combinations(range(13), 2)
    ]
    passages += [
        made_up.replace_words(window, [0, 6, 12]),
        long_item.upper().replace(" ", " ,\n"),
        long_item[60:],
        tiny,
    ]
    passages += [
        made_up.replace_words(item, positions)
        for item in (short, shorter)
        for positions in ([], [3], [2, 5])
    ]
    rows = [
        (
            i,
            f"{made_up.generate_text(i + 50, i % 3 * 4)} {text} {made_up.generate_text(i + 500, i % 4)}",
        )
        for i, text in enumerate(passages)
    ]
    rows += [
        (200, window[:30]),
        (201, window[30:]),
        (None, window),
        rows[0],
        *made_up.make_edge_case_rows(300),
    ]
    docs_df = made_up.make_documents_df(spark, rows)

    expected = expected_overlaps(rows, items)
    assert (
        sorted(
            map(
                tuple,
                decontamination.find_overlaps(
                    docs_df, make_benchmark_df(spark, items)
                ).collect(),
            )
        )
        == expected
    )
    contaminated_ids = {doc_id for doc_id, *_ in expected}
    assert contaminated_ids >= set(range(78)) and 78 not in contaminated_ids

    report = decontamination.contamination_report(
        docs_df, make_benchmark_df(spark, items)
    ).collect()
    assert (
        len(report) == len(rows)
        and {row.doc_id for row in report if row.contaminated} == contaminated_ids
    )
    assert {row.doc_id: tuple(row)[2:] for row in report}[79] == (40, 1, 2)
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, items)
    )
    assert clean_df.columns == docs_df.columns and all(
        map(made_up.keeps_clashing_columns, clean_df.collect())
    )
    assert clean_df.count() == sum(key not in contaminated_ids for key, _ in rows)


def test_detects_short_items_and_items_without_spaces(spark):
    # Synthetic quiz questions.
    questions = ["Who painted the Mona Lisa?", "蒙娜丽莎是谁画的？"]
    questions += [
        " ".join(f"w{n_words}x{i}" for i in range(n_words)) for n_words in range(1, 5)
    ]
    rows = [
        (i, f"{made_up.generate_text(i, 9)} {question} {made_up.generate_text(9, i)}")
        for i, question in enumerate(questions)
    ]
    rows += [
        (10, questions[0]),
        (11, "他问：蒙娜丽莎是谁画的呢"),
        (12, "Who painted the barn?"),
        (13, "丽莎是画家。"),
    ]
    report_df = decontamination.contamination_report(
        made_up.make_documents_df(spark, rows),
        make_benchmark_df(spark, enumerate(questions)),
    )
    expected = {
        **{i: i for i in range(len(questions))},
        10: 0,
        11: 1,
        12: None,
        13: None,
    }
    assert {row.doc_id: row.first_item_id for row in report_df.collect()} == expected


def test_finds_item_with_null_id_at_end_of_long_document(spark):
    item = made_up.generate_text(1, 13)
    docs_df = made_up.make_documents_df(
        spark, [(1, f"{made_up.generate_text(2, 300_000)} {item}")]
    )
    overlaps = decontamination.find_overlaps(
        docs_df, make_benchmark_df(spark, [(None, item)])
    ).collect()
    assert list(map(tuple, overlaps)) == [(1, 300_000, 300_013, None, 0)]


def test_flags_contaminated_documents_with_few_false_positives(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    texts = {row.doc_id: " ".join(reference_words(row.text)) for row in docs}
    items = [
        reference_words(row.text)
        for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]

    def find_docs_sharing_ngram(n):
        ngrams = {
            " ".join(item[i : i + n])
            for item in items
            for i in range(len(item) - n + 1)
        }
        return {
            doc_id
            for doc_id, text in texts.items()
            if any(f" {ngram} " in f" {text} " for ngram in ngrams)
        }

    flagged_ids = {
        row.doc_id
        for row in queries.flag_contamination(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        set() < find_docs_sharing_ngram(13) <= flagged_ids <= find_docs_sharing_ngram(6)
    )


def test_empty_tables(spark):
    docs_df = made_up.make_documents_df(spark, [(1, made_up.generate_text(1, 20))])
    items_df = make_benchmark_df(spark, [(1, made_up.generate_text(1, 20))])
    assert (
        decontamination.contamination_report(docs_df.limit(0), items_df).collect() == []
    )
    assert [
        row.contaminated
        for row in decontamination.contamination_report(
            docs_df, items_df.limit(0)
        ).collect()
    ] == [False]
