from __future__ import annotations

import re
import unicodedata
from collections import Counter

import regex

from moodstream.llm import quality, queries
from tests.llm import made_up

WORD = re.compile("[^\x20\x09-\x0d]+")
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def is_bad_line(line):
    """Return whether a line fails the quality rules, using a word-by-word reference implementation."""
    words = WORD.findall(line)
    label = regex.sub(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "", line).lower()

    def exceeds_threshold(count, percent, min_count=2):
        return count >= min_count and 100 * count > percent * len(words)

    def ends_sentence(word):
        return word.rstrip("\"'”’»)]").endswith(tuple(".!?…;:؟۔।")) or not set(
            word
        ).isdisjoint("。！？")

    def is_non_prose_token(word):
        categories = {unicodedata.category(char) for char in word if char.isalnum()}
        return (
            bool(categories)
            and categories <= {"Lu", "Nd"}
            or word.startswith("www.")
            or "://" in word
            or "@" in word
        )

    has_copyright_year = re.search(
        r"(©[^0-9]*|\(c\) ?)(19|20)[0-9]{2}\b|(19|20)[0-9]{2} ?©", line.lower()
    )
    is_boilerplate = has_copyright_year or any(
        phrase in line.lower() for phrase in quality.BOILERPLATE
    )
    return bool(words) and (
        (
            len(words) <= 40
            and (
                bool(is_boilerplate)
                or exceeds_threshold(
                    sum(map(is_non_prose_token, words)), 50, min_count=3
                )
            )
        )
        or label
        in (
            "home",
            "menu",
            "next",
            "previous",
            "read more",
            "share",
            "search",
            "contact",
            "about",
        )
        or exceeds_threshold(sum(word in set("|>»›•·/") for word in words), 15)
        or not any(map(ends_sentence, words))
        or exceeds_threshold(len(re.findall(r"[!?#*$%&<>=~^]{2,}", line)), 30)
    )


def expected_filter_result(text):
    clean_text = "\n".join(line for line in text.split("\n") if not is_bad_line(line))
    n_clean_words = len(WORD.findall(clean_text))
    return clean_text, not expected_metrics(text)[
        -1
    ] and n_clean_words >= 50 and 100 * n_clean_words >= 60 * len(WORD.findall(text))


def test_cleaning_and_filtering_match_reference_on_stored_documents(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    actual = {
        row.doc_id: (row.clean_text, row.kept)
        for row in quality.assess(docs_df).collect()
    }
    assert actual == {
        row.doc_id: expected_filter_result(row.text) for row in docs_df.collect()
    }


def test_removes_footers_and_keeps_prose_across_languages(spark):
    # Synthetic footers and sentences.
    footers = [
        "© 2024 Beispiel GmbH. Alle Rechte vorbehalten.",
        "Tous droits réservés (c) 1999 Exemple.",
    ]
    footers += [
        "© Пример, 2021. Все права защищены.",
        "Tel. 030 123456, post@example.org, www.example.org.",
    ]
    prose = [
        "Мы долго обсуждали новый раздел Search.",
        "他们推出了 Menu 功能。",
        "I am 5.",
        "Im Jahr 2024 gilt Absatz (c).",
    ]
    docs_df = made_up.make_documents_df(spark, [(1, "\n".join([*footers, *prose]))])
    assert quality.assess(docs_df).first().clean_text.split("\n") == prose
    assert [line for line in footers + prose if not is_bad_line(line)] == prose


def test_metrics_match_reference(spark):
    half_repeated = " ".join(made_up.words(1, 15) * 2 + made_up.words(2, 30)) + "."
    texts = [
        "a b c a b c a",
        "a a a a",
        "ab c d a bc d",
        "x\n\nx\n \n \nx\r\n",
        "<#1> & $2",
        half_repeated,
    ]
    rows = [
        *enumerate([*texts, "to be or " * 70_000, made_up.generate_text(3, 100_000)]),
        *made_up.make_edge_case_rows(100),
    ]
    actual = (
        quality.assess(made_up.make_documents_df(spark, rows))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        (doc_id, *expected_metrics(text or "")) for doc_id, text in rows
    )
    assert expected_metrics(half_repeated)[-2:] == (30, False)


def test_stored_documents_match_reference_metrics_and_quality_labels(spark, data_dir):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = {
        row.doc_id: row for row in queries.assess_quality(spark, data_dir).collect()
    }
    assert {
        doc_id: tuple(row[name] for name in METRIC_COLUMNS)
        for doc_id, row in actual.items()
    } == {doc_id: expected_metrics(text) for doc_id, text in texts.items()}
    labels = [row for row in spark.read.parquet(f"{data_dir}/labels.parquet").collect()]
    confusion_matrix = Counter(
        (row.quality, actual[row.doc_id].kept)
        for row in labels
        if not actual[row.doc_id].base_failed
    )
    assert (
        confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
    )


def test_removes_bad_lines_and_rejects_documents_over_word_loss_threshold(spark):
    # Synthetic prose mixed with synthetic menus, banners and spam.
    body = made_up.generate_text(1, 60)
    bad_lines = {
        "boilerplate": [
            "We use cookies to improve this site.",
            "© 2020 Nobody. ALL RIGHTS RESERVED.",
        ],
        "navigation": [
            "Home | News | Sport | Weather.",
            "Read more »",
            "Start > Shop > Shoes",
            "1,200 likes",
        ],
        "punctuation": [
            "a heading without an end",
            "BUY!! NOW!! CHEAP!!",
            "win$$$ big### today.",
        ],
    }
    good_lines = [
        "",
        "It said “stop.”",
        "This works. And this is cut off",
        "If a > b, then b < a.",
        "你好。",
    ]
    noisy_text = "\n".join([*sum(bad_lines.values(), []), body, *good_lines])
    at_limit, over_limit = (
        f"{body}\n{' '.join(made_up.words(2, n))}" for n in (40, 41)
    )
    docs_df = made_up.make_documents_df(
        spark,
        [
            (1, noisy_text),
            (2, at_limit),
            (3, over_limit),
            (4, made_up.generate_text(1, 49)),
        ],
    )

    noisy_row, *other_rows = quality.assess(docs_df).orderBy("doc_id").collect()
    assert {rule: noisy_row[f"n_{rule}_lines"] for rule in bad_lines} == {
        k: len(v) for k, v in bad_lines.items()
    }
    assert noisy_row.kept and noisy_row.clean_text == "\n".join([body, *good_lines])
    assert [(row.kept, row.base_failed, row.n_lost_words) for row in other_rows] == [
        (True, False, 40),
        (False, False, 41),
        (False, True, 0),
    ]
    cleaned_df = quality.clean(docs_df)
    assert cleaned_df.columns == docs_df.columns and all(
        map(made_up.keeps_clashing_columns, cleaned_df.collect())
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: noisy_row.clean_text,
        2: body,
    }


def test_empty_input_returns_no_rows(spark):
    assert quality.assess(made_up.make_documents_df(spark, [])).collect() == []
