"""Queries that apply the corpus operators to stored tables. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from moodstream.execution import repartition_scan
from moodstream.llm import (
    chat,
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    repeated_spans,
    sharding,
    token_counts,
    warc,
)
from moodstream.llm.frames import text_or_empty
from moodstream.llm.language_id import LanguageModel
from moodstream.llm.minhash import MinHash
from moodstream.llm.piece_lattice import PieceVocabulary
from moodstream.llm.tokenizer_files import tokenizer_path
from moodstream.session import create_scratch_dir

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 4096
N_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def id_checksum(id_col: str) -> Column:
    """Return the unsigned CRC-32 of an id's decimal string, for sampling that is reproducible outside Spark."""
    return crc32(col(id_col).cast("string").cast("binary"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping duplicates and prefixes of other conversations."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    return packing.piece_digests(
        packing.pack_sequences(docs, tokenizer_path(PACKING_TOKENIZER))
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    return near_duplicates.find_duplicate_groups(docs, MinHash(threshold_percent=85))


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document removal statistics."""
    return repeated_spans.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated_df = line_dedup.deduplicate_lines(
        repartition_scan(read_table(spark, data_dir, "documents"))
    )
    return deduplicated_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to two word substitutions."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    return decontamination.contamination_report(
        docs, read_table(spark, data_dir, "benchmark")
    )


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removal counts and whether it passes the filter."""
    assessed_df = quality.assess(
        repartition_scan(read_table(spark, data_dir, "documents"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    removal_cols = (
        *(f"n_{violation}_lines" for violation in quality.LINE_VIOLATIONS),
        "n_lost_words",
    )
    return assessed_df.select(
        "doc_id",
        *metric_cols,
        *removal_cols,
        length("clean_text").cast("long").alias("clean_chars"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to eight shards whose row counts differ by at most one, and return a manifest of the rows."""
    assigned_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), sharding.HashRing(N_SHARDS)
    )
    stored_df = sharding.write_shards(
        assigned_df, f"{create_scratch_dir(spark, 'shards')}/documents"
    )
    return stored_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds 4096, and how many characters fit within that limit."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    counts = col("prefix_counts")
    return token_counts.count_prefix_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens(counts).alias("n_tokens"),
        (token_counts.total_tokens(counts) > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(counts, TOKEN_LIMIT).alias("chars_within_limit"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives and read them back, recomputing each response's digest from its payload."""
    path = f"{create_scratch_dir(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id",
        "payload_bytes",
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% of documents marked ``held_out``."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    held_out = id_checksum("doc_id") % 4 == 2
    model = LanguageModel.fit(
        docs.filter(~held_out),
        PieceVocabulary.from_ranks(tokenizer_path(LANGUAGE_VOCABULARY)),
    )
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
