"""Assign lines to candidate buckets so that, by the pigeonhole principle, any two matching lines share a bucket.

Near-duplicates share a SimHash block or a single-word deletion variant. Lines that are similar at the word level
differ too much to share a block, but they have a long unedited span in common and so share a word shingle from it.
The lowest bit of a bucket key indicates whether its lines are compared by characters or by words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from moodstream.functions.arrays import bind
from moodstream.llm import simhash
from moodstream.llm.line_similarity import LineSimilarity
from moodstream.operators.skew import aggregate_for_skew_join

SHINGLE_WORDS = 4
TOKEN_CHARACTERS = 4
TOKEN_HASH_BITS = 40
COUNTED_LINES = 64
KEY_BITS = 48  # short keys reduce shuffle size; collisions only add candidates


def assign_buckets(
    lines: DataFrame, hashes: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return ``line, bucket`` for ``lines(line, plain, n_words)`` and their ``hashes``, about one row per two words."""
    # Two or more edits leave an unedited span of 2 * half_window words, or half_window + 1 at one end of the line.
    half_window = max(
        n
        for n in range(SHINGLE_WORDS)
        if (4 * n + 1) * similarity.max_edit_percent < 200
    )
    blocks = explode(
        array(*simhash.block_keys(col("simhash"), similarity.twin_bits))
    ).alias("block")
    block_buckets = hashes.select("line", blocks).select(
        "line", tag_bucket_key(col("block"), lit(True)).alias("bucket")
    )
    line_words = lines.select("line", "n_words", F.split("plain", " ").alias("words"))
    shingle_buckets = _select_word_shingles(
        line_words.filter(col("n_words") > 2 * half_window), half_window
    )
    deletion_buckets = _word_deletion_variants(
        line_words.filter(col("n_words") <= 2 * half_window + 1), half_window
    )
    return block_buckets.union(shingle_buckets).union(deletion_buckets)


def split(members: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Split ``members(bucket, size, line, plain)`` into sub-buckets by prefix filtering, losing no similar pairs.

    An edit affects only a few of a line's *tokens* (words or character n-grams). If all lines in a bucket sort their
    tokens in the same order and take a prefix one longer than the number that edits can affect, two similar lines
    both include their first shared token. This holds for any order. Tokens that are frequent in the bucket sort last,
    which separates lines that merely quote the same passage. A sample of about ``COUNTED_LINES`` lines is enough to
    identify those tokens.

    Returns ``bucket, line`` and the original bucket size as ``parent_size``.
    """
    bucket = col("bucket")
    edit_percent = max(1, similarity.max_edit_percent)
    width = min(TOKEN_CHARACTERS, 100 // edit_percent)
    by_characters = is_character_bucket(bucket)
    words = F.split("plain", " ")
    tokens = transform(
        when(by_characters, _character_ngrams(col("plain"), width)).otherwise(words),
        _token_sort_key,
    )
    sample = members.filter(pmod(xxhash64(bucket, "line"), col("size")) < COUNTED_LINES)
    counts = (
        sample.select(bucket, explode(array_distinct(tokens)).alias("token"))
        .groupBy(bucket, "token")
        .count()
    )
    rarest_first = sort_array(collect_list(struct("count", "token"))).token.alias(
        "common"
    )
    joined = members.join(
        aggregate_for_skew_join(
            counts.filter(col("count") > 1), "bucket", rarest_first
        ),
        "bucket",
        "left",
    )

    def sort_by_frequency(line_tokens: Column) -> Column:
        common = coalesce("common", array())
        return concat(
            sort_array(array_except(line_tokens, common)),
            array_intersect(common, line_tokens),
        )

    # A longer line is allowed more edits, but has correspondingly more tokens.
    max_affected_ngrams = similarity.allowed_edits(
        F.length("plain").cast("long") * width
    )
    max_affected = when(by_characters, max_affected_ngrams).otherwise(
        similarity.word_edits(size(words))
    )
    prefixes = joined.withColumn(
        "token",
        explode(
            F.slice(bind(tokens, sort_by_frequency), 1, max_affected.cast("int") + 1)
        ),
    )
    sub_bucket = tag_bucket_key(xxhash64(bucket, "token"), by_characters)
    return prefixes.select(
        sub_bucket.alias("bucket"), "line", col("size").alias("parent_size")
    )


def tag_bucket_key(key: Column, by_characters: Column) -> Column:
    return key.bitwiseAND((1 << KEY_BITS) - 2).bitwiseOR(by_characters.cast("long"))


def is_character_bucket(bucket: Column) -> Column:
    return bucket.bitwiseAND(1) == 1


def _select_word_shingles(lines: DataFrame, half_window: int) -> DataFrame:
    """Bucket lines by shingles of ``half_window + 1`` words: one at each end and one per sliding window.

    Each window selects a shingle that starts or ends with its longest word. The choice depends only on the window,
    and overlapping windows usually select the same shingle (a mod-minimizer).
    """
    window_size = max(1, 2 * half_window)
    n_words = col("n_words")
    pos = col("at")

    def get_shingle_start(start: Column) -> Column:
        lengths = (
            octet_length(get("words", start + offset)).cast("long")
            for offset in range(window_size)
        )
        ranks = [
            shiftleft(length, 3).bitwiseOR(offset)
            for offset, length in enumerate(lengths)
        ]
        minimizer = (
            start + (greatest(*ranks).bitwiseAND(7) % half_window).cast("int")
            if half_window
            else start
        )
        return (
            when(start < 0, 0)
            .when(start > n_words - window_size, n_words - half_window - 1)
            .otherwise(minimizer)
        )

    windows = lines.withColumn(
        "at", explode(sequence(lit(-1), n_words - window_size + 1))
    )
    deduplicated_windows = windows.filter(
        (pos < 0) | (get_shingle_start(pos) != get_shingle_start(pos - 1))
    )
    shingles = deduplicated_windows.withColumn("start", get_shingle_start(pos))
    shingle_hash = xxhash64(
        *(get("words", col("start") + offset) for offset in range(half_window + 1))
    )
    return shingles.select(
        "line", tag_bucket_key(shingle_hash, lit(False)).alias("bucket")
    )


def _word_deletion_variants(lines: DataFrame, half_window: int) -> DataFrame:
    """Bucket short lines by their full text and each single-word deletion, as one edit may leave no shingle intact."""
    deletions = lines.withColumn("omitted", explode(sequence(lit(0), "n_words")))
    variants = deletions.withColumn(
        "words", F.filter("words", lambda _, pos: pos != col("omitted"))
    )
    bucket = tag_bucket_key(xxhash64(lit(0), "words"), size("words") < 2 * half_window)
    return variants.filter(size("words") > 0).select("line", bucket.alias("bucket"))


def _character_ngrams(text: Column, width: int) -> Column:
    """Return all character n-grams of length ``width``, plus the partial n-grams at both ends."""

    def build_ngrams(characters: Column) -> Column:
        def get_ngram(start: Column) -> Column:
            return concat_ws(
                "", *(get(characters, start + offset) for offset in range(width))
            )

        return transform(sequence(lit(1 - width), size(characters) - 1), get_ngram)

    return bind(regexp_extract_all(text, lit("."), 0), build_ngrams)


def _token_sort_key(token: Column) -> Column:
    """Return a hash that sorts longer tokens first, since they tend to be rarer."""
    length_prefix = shiftleft(-octet_length(token).cast("long"), TOKEN_HASH_BITS)
    return length_prefix.bitwiseOR(
        shiftrightunsigned(xxhash64(token), 64 - TOKEN_HASH_BITS)
    )
