"""Line-level quality filtering: remove low-quality lines, and reject a document if too little text remains."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from moodstream.execution import with_column_once
from moodstream.functions.arrays import bind
from moodstream.llm.frames import text_or_empty, unused_name

WORD_SEPARATOR = r"[ \t-\r]"
SYMBOLS = "#*$%&|<>"
# Sentence terminators in Latin, Greek, Arabic, Indic and East Asian scripts, with optional closing quotes or brackets.
SENTENCE_END = r"""[.!?…;:؟۔।]["'”’»)\]]*(?:\s|$)|[。！？]"""
PUNCTUATION_RUN = r"[!?#*$%&<>=~^]{2,}"
MENU_SEPARATOR = r"(?<!\S)[|>»›•·/](?!\S)"
NON_WORD_RUN = r"[^\p{L}\p{N}]*"
# Lines that contain only a link or button label, or an engagement counter.
MENU_LABEL = (
    rf"(?i)^{NON_WORD_RUN}(?:home|menu|next|previous|back to top|skip to (?:main )?content|read more|share|search|log ?in|"
    rf"sign (?:in|up)|contact(?: us)?|about(?: us)?|\d[\d.,]*[km]? (?:likes|shares|comments|views)){NON_WORD_RUN}$"
)
# Language-independent indicator of a legal footer: a copyright sign next to a year.
YEAR = r"(?:19|20)\d\d(?!\d)"
COPYRIGHT = rf"(?:©\D{{0,40}}|\([cC]\) ?){YEAR}|{YEAR} ?©"
# Non-prose words in any language: URLs, email addresses, and words with only uppercase letters and digits.
TAG_WORD = r"(?<!\S)(?:[^\s\p{L}\p{N}]*+[\p{Lu}\p{N}][^\s\p{Ll}\p{Lo}]*+(?!\S)|www\.|[^\s:@]*+(?:://|@))"
# Phrases common in cookie banners, legal footers and placeholder text.
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)
LINE_VIOLATIONS = ("boilerplate", "navigation", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds, expressed as word counts or as percentages of the word count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    max_mark_run_percent: int = 30
    max_separator_percent: int = 15
    max_tag_percent: int = 50
    max_boilerplate_words: int = 40
    boilerplate: tuple[str, ...] = BOILERPLATE


def assess(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id`` and all ``evaluate_text`` fields for each row of ``docs(doc_id, text)``, without a shuffle.

    Rows are evaluated independently: duplicate rows get identical results, null ids are preserved, and empty input
    yields empty output. Null text is treated as empty, long texts are not truncated, and other columns are ignored
    regardless of their names.
    """
    return docs.select("doc_id", inline(array(evaluate_text(text_or_empty(), rules))))


def clean(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass the quality filter, with ``text`` cleaned and all other columns unchanged."""
    result_col = unused_name(docs.columns, "verdict")
    evaluated_df = with_column_once(
        docs, result_col, evaluate_text(text_or_empty(), rules)
    )
    return (
        evaluated_df.filter(col(result_col).kept)
        .withColumn("text", col(result_col).clean_text)
        .drop(result_col)
    )


def evaluate_text(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct with quality metrics, the cleaned text and whether the text passes the filter.

    Words are split on ASCII whitespace and lines on line feeds. These metrics are computed on the original text:
    ``n_words``; ``word_chars``, the total characters in words; ``n_symbols``; ``n_dup_lines``, non-blank lines
    that duplicate an earlier line; and ``n_repeat_words``, words in a trigram that occurs more than once.
    ``base_failed`` is true if the text is too short or too repetitive.

    ``n_boilerplate_lines``, ``n_navigation_lines`` and ``n_punctuation_lines`` count the lines flagged by
    ``line_violation``. ``clean_text`` excludes those lines, and ``n_lost_words`` counts their words. ``kept`` is
    false if the base check failed, too many words were removed or too few remain; a value equal to a threshold
    passes. Empty and blank texts have no words and fail the base check. Runs in ``O(n log n)`` time for ``n`` words,
    even on highly repetitive text.
    """

    def evaluate_lines(lines: Column) -> Column:
        rejected_lines = F.filter(lines, lambda line: line.fault.isNotNull())
        non_blank = transform(
            F.filter(lines, lambda line: size(line.words) > 0), lambda line: line.text
        )
        metrics = bind(
            flatten(lines.words),
            lambda words: struct(
                size(words).cast("long").alias("n_words"),
                length(array_join(words, "")).cast("long").alias("word_chars"),
                regexp_count(text, lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
                bind(non_blank, lambda arr: size(arr) - size(array_distinct(arr)))
                .cast("long")
                .alias("n_dup_lines"),
                _count_repeated_trigram_words(words).alias("n_repeat_words"),
                *(
                    size(F.filter(lines, _has_violation(violation)))
                    .cast("long")
                    .alias(f"n_{violation}_lines")
                    for violation in LINE_VIOLATIONS
                ),
                size(flatten(rejected_lines.words)).cast("long").alias("n_lost_words"),
                array_join(
                    F.filter(lines, lambda line: line.fault.isNull()).text, "\n"
                ).alias("clean_text"),
            ),
        )
        return bind(metrics, apply_thresholds)

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        within_loss_limit = (
            100 * metrics.n_lost_words <= rules.max_lost_percent * metrics.n_words
        )
        long_enough = metrics.n_words - metrics.n_lost_words >= rules.min_words
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & within_loss_limit & long_enough
        )

    def annotate_line(line: Column) -> Column:
        return bind(
            array_remove(split(line, WORD_SEPARATOR), ""),
            lambda words: struct(
                line.alias("text"),
                words.alias("words"),
                line_violation(line, size(words), rules).alias("fault"),
            ),
        )

    return bind(transform(split(text, "\n"), annotate_line), evaluate_lines)


def line_violation(
    line: Column, n_words: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the category of the first rule a line violates, or null. Blank lines always pass.

    ``boilerplate``: a short line with a boilerplate phrase or a dated copyright notice. ``navigation``: a menu label,
    or two or more standalone separators above the density threshold. ``punctuation``: no sentence terminator in the
    line, or two or more punctuation runs such as ``!!`` and ``###`` above the density threshold. A short line that
    passes these checks is still ``boilerplate`` if it has three or more URLs, email addresses, numbers or uppercase
    words and they exceed ``max_tag_percent``. Only the boilerplate phrases and menu labels are language-specific.
    """

    def exceeds_density(pattern: str, max_percent: int, min_count: int = 2) -> Column:
        n_matches = regexp_count(line, lit(pattern)).cast("long")
        return bind(
            n_matches,
            lambda count: (count >= min_count)
            & (100 * count > max_percent * n_words.cast("long")),
        )

    is_short = n_words <= rules.max_boilerplate_words
    has_boilerplate = (
        line.rlike("(?iu)" + "|".join(map(re.escape, rules.boilerplate)))
        if rules.boilerplate
        else False
    )
    return (
        when(n_words == 0, lit(None).cast("string"))
        .when(is_short & (line.rlike(COPYRIGHT) | has_boilerplate), "boilerplate")
        .when(
            line.rlike(MENU_LABEL)
            | exceeds_density(MENU_SEPARATOR, rules.max_separator_percent),
            "navigation",
        )
        .when(
            ~line.rlike(SENTENCE_END)
            | exceeds_density(PUNCTUATION_RUN, rules.max_mark_run_percent),
            "punctuation",
        )
        .when(
            is_short & exceeds_density(TAG_WORD, rules.max_tag_percent, min_count=3),
            "boilerplate",
        )
    )


def _has_violation(violation: str):
    return lambda line: line.fault == violation


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, by sorting trigram hashes and comparing adjacent entries."""

    def hash_trigram(_: Column, start: Column) -> Column:
        trigram_hash = xxhash64(*(get(words, start + offset) for offset in range(3)))
        return struct(trigram_hash.alias("run"), start.alias("start"))

    def find_repeated_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (item.run == get(sorted_trigrams, index - 1).run) | (
                item.run == get(sorted_trigrams, index + 1).run
            )

        return sort_array(F.filter(sorted_trigrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, index: least(lit(3), start - get(starts, index - 1))
        )
        return aggregate(
            new_word_counts, lit(0).cast("long"), lambda total, count: total + count
        )

    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), hash_trigram
    )
    return bind(bind(sort_array(trigrams), find_repeated_starts), count_covered_words)
