from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from moodstream.llm import queries, token_counts
from moodstream.llm.tokenizer_files import tokenizer_path
from tests.llm import made_up

FILE = tokenizer_path(queries.COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=FILE)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        " " * 17,
        "\n",
        "\r",
        "\x00",
        "▁",
        "<s>",
        "<0x41>",
        "the",
        "ing",
        "tion",
        "aaaa",
        "....",
        "é",
        "漢",
        "😀",
        "12",
    ]
)


def prefix_counts(text):
    return [len(REFERENCE_TOKENIZER.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_prefix_counts_match_sentencepiece(texts):
    counts, offsets = token_counts.counter_for(Path(FILE).read_bytes()).count(
        pa.array(texts)
    )
    assert [
        counts[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(prefix_counts, texts))


def test_token_budget_queries_use_precomputed_prefix_counts(spark):
    rows = [
        (1, "The internationalisation of understanding"),
        *made_up.make_edge_case_rows(10),
    ]
    counts_col = col("prefix_counts")
    result_df = token_counts.count_prefix_tokens(
        made_up.make_documents_df(spark, rows), FILE
    ).select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens(counts_col),
        token_counts.prefix_token_count(counts_col, lit(9)),
        token_counts.max_prefix_length(counts_col, 2),
        token_counts.max_prefix_length(counts_col, 0),
    )

    def expected_row(doc_id, text):
        counts = prefix_counts(text)
        max_length = max(end for end, count in enumerate(counts) if count <= 2)
        return (
            doc_id,
            len(text.encode()),
            counts[-1],
            counts[min(9, len(text))],
            max_length,
            0,
        )

    assert made_up.to_sorted_tuples(result_df.collect()) == made_up.to_sorted_tuples(
        expected_row(doc_id, text or "") for doc_id, text in rows
    )


def test_counts_very_long_texts_and_words_without_truncation(spark):
    rows = [(1, made_up.generate_text(1, 200_000)), (2, "ab" * 30_000), (3, " " * 5001)]
    result_df = token_counts.count_prefix_tokens(
        made_up.make_documents_df(spark, rows), FILE
    )
    totals = result_df.select(
        "doc_id", token_counts.total_tokens(col("prefix_counts"))
    ).collect()
    assert dict(totals) == {
        doc_id: len(REFERENCE_TOKENIZER.encode(text)) for doc_id, text in rows
    }


def test_token_counts_match_sentencepiece_on_stored_documents(spark, data_dir):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.count_tokens(spark, data_dir).collect()
    expected = {
        doc_id: len(REFERENCE_TOKENIZER.encode(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.n_tokens for row in actual} == expected
    over_limit_rows = [row for row in actual if row.over_limit]
    assert over_limit_rows and all(row.n_tokens > 4096 for row in over_limit_rows)
    assert all(
        len(REFERENCE_TOKENIZER.encode(texts[row.doc_id][: row.chars_within_limit]))
        <= 4096
        for row in over_limit_rows
    )


def test_handles_empty_input_and_rejects_negative_budget(spark):
    assert (
        token_counts.count_prefix_tokens(
            made_up.make_documents_df(spark, []), FILE
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        token_counts.max_prefix_length(col("prefix_counts"), -1)
