"""Individual text cleaning steps for posts. Steps that return text preserve nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collate,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

# Cleaning patterns in Java regex syntax: \s, \w and \p{Alnum} match ASCII only.
LINK_PREFIX = r"^(?:https?://(?:www\.)?|www\.)"
WHOLE_LINK = r"(?<!\p{Alnum})(?i:https?://|www\.)\S*"
HASHTAG = r"#\S*"
NON_LETTER = r"[^A-Za-z ]"
QUOTE_OR_GAP = r'"|\s{2,}'
NON_ASCII = r"\P{ASCII}+"
LETTER_RUN = r"[a-z]{3,}"
TAG = r"[#@](?<!\w.)\w+"

# A word is a sequence of Unicode letters and digits, their combining marks, and underscores. Word
# boundaries are matched explicitly because \b behaves differently in Java 17 and Java 21.
_WORD_START = r"\p{L}\p{Nd}_"
_WORD = r"(?:[\p{L}\p{Nd}]++\p{Mn}*+|_)++"
_LINE_BREAK = r"\n\r\x{85}\x{2028}\x{2029}"
MENTION = rf"@++(?:{_WORD}|[^{_WORD_START}{_LINE_BREAK}]++(?=[{_WORD_START}]))"
SHORT_OR_CAPTURED_WORD = rf"\w{{1,2}}+(?![{_WORD_START}]|(?<!_)\p{{Mn}})\s?|({_WORD})"


def strip_link_prefix(text: Column) -> Column:
    """Remove a leading lowercase ``http://``, ``https://`` or ``www.`` from the text, keeping the host."""
    return _replace_if(
        text.startswith("http") | text.startswith("www."), text, LINK_PREFIX
    )


def strip_whole_links(text: Column) -> Column:
    """Remove every link up to the next whitespace, matching case-insensitively anywhere in the text."""
    return _replace_if(_may_contain_link(text), text, WHOLE_LINK)


def count_links(text: Column) -> Column:
    """Count the links that ``strip_whole_links`` would remove, returning 0 for null."""
    return when(_may_contain_link(text), regexp_count(text, lit(WHOLE_LINK))).otherwise(
        0
    )


def strip_mentions(text: Column) -> Column:
    """Trim, then remove each sequence of ``@`` and the text after it up to the next word boundary.

    This also removes the first label of an email domain, and concatenates the surrounding text:
    ``abc@ def`` becomes ``abcdef``.
    """
    return _replace_if(text.contains("@"), trim(text), MENTION)


def strip_hashtags(text: Column) -> Column:
    """Trim, then remove everything from each ``#`` to the next whitespace, even inside a word."""
    return _replace_if(text.contains("#"), trim(text), HASHTAG)


def strip_non_letters(text: Column) -> Column:
    """Replace each character other than an ASCII letter or a space with a single space."""
    return regexp_replace(text, NON_LETTER, " ")


def squeeze_spaces(text: Column) -> Column:
    """Trim, then replace each double quote and each sequence of repeated whitespace with a single space."""
    return regexp_replace(trim(text), QUOTE_OR_GAP, " ")


def lowercase(text: Column) -> Column:
    """Lowercase using full Unicode case mapping. The collation makes the result locale-independent."""
    return lower(collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def drop_short_words(text: Column) -> Column:
    """Remove ASCII words of one or two characters, each with up to one trailing whitespace character."""
    return regexp_replace(text, SHORT_OR_CAPTURED_WORD, "$1")


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def split_on_whitespace(text: Column) -> Column:
    """Split on whitespace into non-empty tokens."""
    return find_all(text, r"\S+")


def tokenize(text: Column) -> Column:
    """Lowercase and split on whitespace, preserving punctuation."""
    return split_on_whitespace(lowercase(text))


def words(text: Column, whole_links: bool = False) -> Column:
    """Strip links, mentions and hashtags, then extract lowercase words of three or more letters.

    A single regex extraction replaces the non-letter, whitespace, short-word and split steps.
    Non-ASCII characters are replaced with spaces first, because a few of them lowercase to ASCII letters.
    """
    without_links = strip_whole_links(text) if whole_links else strip_link_prefix(text)
    without_mentions = _replace_if(text.contains("@"), without_links, MENTION)
    has_hashtag_or_non_ascii = text.contains("#") | (octet_length(text) != length(text))
    ascii_text = _replace_if(
        has_hashtag_or_non_ascii, without_mentions, f"{HASHTAG}|{NON_ASCII}", " "
    )
    return find_all(lower(ascii_text), LETTER_RUN)


def tags(text: Column) -> Column:
    """Extract distinct, lowercased hashtags and mentions from raw text, keeping the ``#`` or ``@`` prefix."""
    return array_distinct(transform(find_all(text, TAG), lambda tag: lower(tag)))


def _may_contain_link(text: Column) -> Column:
    return text.contains("://") | text.contains("w.") | text.contains("W.")


def _replace_if(
    may_match: Column, text: Column, pattern: str, replacement: str = ""
) -> Column:
    """Apply a regex replacement only to rows that pass a cheap pre-check. Most posts have no link, mention or tag."""
    return when(may_match, regexp_replace(text, pattern, replacement)).otherwise(text)
