"""Stop lists: the standard English one, a stored one, or a user's own file."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lower

from moodstream.execution import collect_bounded
from moodstream.functions.text import find_all

MAX_STOP_WORDS = 50_000


def english_stop_words() -> frozenset[str]:
    """MLlib's English list. It holds ``not``, so ``not good`` cleans to ``good``. Needs a running session."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


def stop_words_from_table(words: DataFrame, column: str = "word") -> frozenset[str]:
    """A list stored as one lower-case word per row."""
    return frozenset(
        row[0]
        for row in collect_bounded(words.select(column), MAX_STOP_WORDS, "stop words")
    )


def stop_words_from_lines(lines: DataFrame, column: str = "value") -> frozenset[str]:
    """A list as people write it: any case, any number of words per line, and repeats.

    Lines are split at everything but ASCII letters, digits and underscores, so ``didn't`` stops the
    ``didn`` that cleaning leaves of it.
    """
    pieces = lines.select(explode(find_all(col(column), r"\w+")).alias("piece"))
    return stop_words_from_table(pieces.select(lower("piece").alias("word")).distinct())
