"""Convert raw text into the clean tokens used by all word counts and models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists

from moodstream.functions import text as steps


@dataclass(frozen=True)
class Cleaner:
    """Text cleaning configuration: lowercase stop words and a link removal mode.

    Links, mentions and hashtags are removed in that order. Tokens are the remaining sequences of three
    or more ASCII letters, lowercased, excluding stop words; order and duplicates are preserved. By default
    only a link's leading ``http://`` or ``www.`` is removed, matching how published models were trained;
    ``whole_links`` removes links entirely.
    """

    stop_words: frozenset[str]
    whole_links: bool = False

    @classmethod
    def described_by(cls, config: dict) -> Cleaner:
        return cls(frozenset(config["stop_words"]), config["whole_links"])

    def describe(self) -> dict:
        """Return the configuration as a JSON-serializable dict."""
        return {"stop_words": sorted(self.stop_words), "whole_links": self.whole_links}

    def words(self, text: Column) -> Column:
        """Return the tokens before stop word removal. These are the input to scoring and counting."""
        return steps.words(text, self.whole_links)

    def is_stop_word(self, word: Column) -> Column:
        return word.isin(sorted(self.stop_words))

    def has_token(self, words: Column) -> Column:
        return exists(words, lambda word: ~self.is_stop_word(word))

    def without_stop_words(self, words: Column) -> Column:
        """Remove stop words from an array of lowercase words."""
        return F.filter(words, lambda word: ~self.is_stop_word(word))

    def without_stop_words_in_any_case(self, words: Column) -> Column:
        """Remove stop words case-insensitively, preserving the case of the remaining words."""
        return F.filter(words, lambda word: ~self.is_stop_word(steps.lowercase(word)))

    def tokens(self, text: Column) -> Column:
        """Return the clean tokens, or an empty array (never null) if there are none."""
        return self.without_stop_words(self.words(text))
