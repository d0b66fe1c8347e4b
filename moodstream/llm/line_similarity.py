"""Near-duplicate criteria for lines. The same rule applies regardless of line length."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    concat_ws,
    decode,
    forall,
    greatest,
    least,
    levenshtein,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    substring,
    transform,
    unhex,
    xxhash64,
)

from moodstream.functions.text import lowercase
from moodstream.llm.simhash import N_BITS, hamming_distance

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Words separated by single spaces. Matching a-z first avoids the slower Unicode checks for most characters.
NORMALISED_SPAN = rf"(?:[a-z]+(?: (?=[a-z]))?|{WORD_CHARACTER})++"
WORD_CODES = range(
    0x10000, 0x110000
)  # code points that encode words for word-level edit distance
# (chunk length, max edits per chunk) for the fast-path similarity checks.
PIECEWISE_TRIALS = ((256, 12), (4096, 96))


@dataclass(frozen=True)
class LineSimilarity:
    """Normalised lines match if their SimHashes are within ``max_differing_bits`` and their edit distance is small.

    The word-level edit distance may be up to ``max_edit_percent`` of the longer line's word count. Near-identical
    lines may meet that percentage at character level instead. These are lines with SimHashes within ``twin_bits``
    (including all that differ only in numbers), and lines of two or more words that differ by a single word.
    """

    max_differing_bits: int = 24
    max_edit_percent: int = 15
    twin_bits: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_percent < 100:
            raise ValueError(
                f"max_edit_percent must be from 0 to 99, not {self.max_edit_percent}."
            )
        if not 0 <= self.twin_bits <= N_BITS:
            raise ValueError(
                f"twin_bits must be from 0 to {N_BITS}, not {self.twin_bits}."
            )

    def allowed_edits(self, length: Column) -> Column:
        return call_function(
            "div", length.cast("long") * self.max_edit_percent, lit(100)
        )

    def word_edits(self, n_words: Column) -> Column:
        """Return the maximum word edits between matching lines, unless their SimHashes are within ``twin_bits``."""
        return greatest(lit(1), self.allowed_edits(n_words))

    def are_close(self, left: Column, right: Column) -> Column:
        """Check whether two SimHashes are within the Hamming distance threshold."""
        return hamming_distance(left, right) <= self.max_differing_bits

    def are_linked(self, left: Column, right: Column) -> Column:
        """Apply the full matching rule to two line structs with ``simhash``, ``plain`` and ``coded`` fields."""

        def max_length(field: str) -> Column:
            return greatest(F.length(left[field]), F.length(right[field]))

        def is_similar(field: str) -> Column:
            return within_edit_distance(
                left[field], right[field], self.allowed_edits(max_length(field))
            )

        within_one_word = (max_length("coded") > 1) & (
            levenshtein(left.coded, right.coded, 1) >= 0
        )
        near_identical = (
            hamming_distance(left.simhash, right.simhash) <= self.twin_bits
        ) | within_one_word
        return self.are_close(left.simhash, right.simhash) & (
            is_similar("coded") | (near_identical & is_similar("plain"))
        )


def normalise(line: Column) -> Column:
    """Lowercase a line and join its runs of letters, marks and digits with single spaces."""
    return concat_ws(" ", regexp_extract_all(lowercase(line), lit(NORMALISED_SPAN), 0))


def has_word(line: Column) -> Column:
    """Check whether the line is non-empty after ``normalise``."""
    return lowercase(line).rlike(WORD_CHARACTER)


def coded(normalised: Column) -> Column:
    """Encode each word as a single character by hashing it to one of about a million code points."""

    def encode_word(word: Column) -> Column:
        return lpad(
            F.hex(pmod(xxhash64(word), lit(len(WORD_CODES))) + WORD_CODES.start), 8, "0"
        )

    return decode(
        unhex(array_join(transform(split(normalised, " "), encode_word), "")), "UTF-32"
    )


def within_edit_distance(left: Column, right: Column, max_distance: Column) -> Column:
    """Check whether the Levenshtein distance is at most ``max_distance``. The full check is quadratic in length.

    The sum of per-chunk distances is an upper bound on the full distance, so cheaper chunked checks run first.
    """
    max_length = greatest(F.length(left), F.length(right)).cast("long")

    def chunks_match(n_chunks: Column, max_edits: Column) -> Column:
        def get_chunk(line: Column, index: Column) -> Column:
            start, end = (
                call_function("div", i * F.length(line), n_chunks)
                for i in (index, index + 1)
            )
            return substring(line, (start + 1).cast("int"), (end - start).cast("int"))

        threshold = least(max_edits, call_function("div", max_distance, n_chunks)).cast(
            "int"
        )
        return forall(
            sequence(lit(0), n_chunks - 1),
            lambda i: call_function(
                "levenshtein", get_chunk(left, i), get_chunk(right, i), threshold
            )
            >= 0,
        )

    fast_path_match = lit(False)
    for chunk_length, max_edits in PIECEWISE_TRIALS:
        fast_path_match = fast_path_match | chunks_match(
            ceil(max_length / chunk_length), lit(max_edits)
        )
    return fast_path_match | chunks_match(lit(1).cast("long"), max_distance)
