"""Text cleaning tests on synthetic, deliberately malformed posts."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from moodstream import Cleaner
from moodstream.execution import create_local_df
from moodstream.functions import text
from moodstream.operators import words
from moodstream.sources import stop_lists
from tests import brute_force, samples

TEXTS = [
    value for value in samples.EDGE_CASE_TEXTS if value is not None
] + samples.generate_fuzzed_texts(6000)


def apply(spark, transform, values):
    df = create_local_df(spark, enumerate(values), "position int, value string")
    return [
        row[1]
        for row in sorted(df.select("position", transform(col("value"))).collect())
    ]


def test_tokenizes_examples_with_english_stop_words(spark):
    examples = {
        "@bob I love this #sunny day!!!": ["love", "day"],
        "good good bad": ["good", "good", "bad"],
        "https://www.example.com/page": ["example", "com", "page"],
        "see http://example.com/page": ["see", "http", "example", "com", "page"],
        " http://example.com": ["http", "example", "com"],
        "mail bob@example.com": ["mail", "bob", "com"],
        "meet @ noon": ["meet", "noon"],
        "abc@ def": ["abcdef"],
        "page#top great": ["page", "great"],
        "Café WOW 100%": ["caf", "wow"],
        "hello\nworld": ["hello", "world"],
        "not good": ["good"],
        "I don't like it": ["like"],
        "didn't like": ["didn", "like"],
        "\u212aelvin İstanbul IRIS": ["elvin", "stanbul", "iris"],
        "ok :)": [],
        None: [],
    }
    assert apply(
        spark, Cleaner(stop_lists.english_stop_words()).tokens, examples
    ) == list(examples.values())


def test_whole_links_option_strips_urls_at_any_position(spark):
    values = [
        "see HTTP://example.com/page now",
        "(www.example.com) xwww.film.org",
        "good film",
        None,
    ]
    tokenize = Cleaner(frozenset(), whole_links=True).tokens
    assert apply(spark, tokenize, values) == [
        ["see", "now"],
        ["xwww", "film", "org"],
        ["good", "film"],
        [],
    ]
    assert apply(spark, text.count_links, values) == [1, 1, 0, 0]


@pytest.mark.parametrize(
    "step",
    ["strip_link_prefix", "strip_mentions", "strip_hashtags", "drop_short_words"],
)
def test_cleaning_step_matches_reference_implementation(spark, step):
    expected = [getattr(brute_force, step)(value) for value in TEXTS]
    assert apply(spark, getattr(text, step), [*TEXTS, None]) == [*expected, None]


def test_tokens_match_reference_implementation(spark, cleaner):
    assert apply(spark, cleaner.tokens, TEXTS) == [
        brute_force.tokens(value, cleaner.stop_words) for value in TEXTS
    ]


def test_fused_cleaning_matches_sequential_steps(spark, cleaner):
    def clean_sequentially(column):
        for step in (
            text.strip_link_prefix,
            text.strip_mentions,
            text.strip_hashtags,
            text.strip_non_letters,
            text.squeeze_spaces,
            text.lowercase,
            text.drop_short_words,
            text.tokenize,
        ):
            column = step(column)
        return cleaner.without_stop_words_in_any_case(column)

    assert apply(spark, clean_sequentially, TEXTS) == apply(
        spark, cleaner.tokens, TEXTS
    )


def test_lowercase_uses_locale_independent_unicode_rules(spark):
    values = ["IRIS É", "İ", "ΟΔΟΣ ΣΑ", "\u212aß", *TEXTS]
    assert apply(spark, text.lowercase, values) == [value.lower() for value in values]


def test_collapses_spaces_and_replaces_non_letters(spark):
    assert apply(spark, text.squeeze_spaces, [' a  "b"\tc \n d  ']) == ["a  b \tc d"]
    assert apply(spark, text.squeeze_spaces, [' "a" ', "a \n"]) == [" a ", "a "]
    assert apply(spark, text.strip_non_letters, ["a😀1\té B"]) == ["a     B"]


def test_tags_keep_prefix_and_are_deduplicated(spark):
    values = ["#Fun a#no #fun#no ##Day (@Ann_1) x@no #", None]
    assert apply(spark, text.tags, values) == [["#fun", "#day", "@ann_1"], []]


def test_custom_stop_words_can_preserve_negations(spark):
    lines = create_local_df(
        spark, [("  The ",), ("",), ("didn't, VERY",), ("the",)], "value string"
    )
    custom_stop_words = stop_lists.stop_words_from_lines(lines)
    assert custom_stop_words == {"the", "didn", "t", "very"}
    assert apply(
        spark, Cleaner(custom_stop_words).tokens, ["the film is not very good"]
    ) == [["film", "not", "good"]]


def test_cleans_long_text_without_truncation(spark, cleaner):
    posts = create_local_df(
        spark,
        [("@ann good #x the " * 100_000 + "@" + "é_" * 100_000 + " last",)],
        "value string",
    )
    assert samples.collect_sorted_rows(words.word_counts(posts, cleaner)) == [
        ("good", 100_000),
        ("last", 1),
    ]
