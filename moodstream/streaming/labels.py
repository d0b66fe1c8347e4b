"""Streaming jobs over labelled data: running audit metrics and incremental model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, count_if, desc
from pyspark.sql.streaming import StreamingQuery

from moodstream.execution import create_local_df
from moodstream.functions.tokens import Cleaner
from moodstream.models.learners import filter_valid_classes
from moodstream.models.naive_bayes import NaiveBayes
from moodstream.models.vocabulary import DEFAULT_RULE, VocabularyRule, explode_terms
from moodstream.operators import metrics
from moodstream.sources.versioned import CommitLog, VersionedTable
from moodstream.streaming import runtime
from moodstream.streaming.runtime import DEFAULT_TRIGGER, Trigger

# Tokens are never empty, so the empty string is a safe sentinel term for per-class row counts.
_ROW_COUNT_TERM = ""


def start_audit_scores(
    sheet: DataFrame, output: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Publish accuracy and weighted F1 over all manual labels so far. The streaming state is the confusion matrix."""
    table = VersionedTable(sheet.sparkSession, f"{output}/table")

    def publish_scores(confusion_df: DataFrame, metadata: dict) -> None:
        scores = metrics.weighted_scores(confusion_df, "hand", "pred", weight="n_rows")
        table.replace(scores.select("n_used", "accuracy", "weighted_f1"), metadata)

    writer = metrics.confusion_counts(sheet, "hand", "pred").writeStream.outputMode(
        "complete"
    )
    handler = runtime.make_idempotent_handler(table.note, publish_scores)
    return runtime.start(
        sheet.sparkSession, writer.foreachBatch(handler), output, trigger
    )


def read_audit_scores(spark: SparkSession, output: str) -> DataFrame:
    return VersionedTable(spark, f"{output}/table").read()


def start_naive_bayes_updates(
    corpus: DataFrame,
    cleaner: Cleaner,
    output: str,
    rule: VocabularyRule = DEFAULT_RULE,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """After each batch, publish a binary naive Bayes model trained on all labelled posts so far.

    The streaming state holds counts for every term, so a term that becomes frequent enters the vocabulary
    with its full history. Counts never decrease, so the only candidates for the new vocabulary are the
    previous vocabulary and the terms updated in the batch.
    """
    spark = corpus.sparkSession
    commit_log = CommitLog(spark, f"{output}/model")
    tokens = array_append(cleaner.tokens(col("text")), _ROW_COUNT_TERM).alias("tokens")
    counts = (
        explode_terms(filter_valid_classes(corpus).select("class", tokens), "class")
        .groupBy("term")
        .agg(
            count_if(col("class") == 0).alias("n0"),
            count_if(col("class") == 1).alias("n1"),
            count_if("is_first").alias("n_rows"),
        )
    )

    def publish_model(updated_counts: DataFrame, batch_id: int) -> None:
        is_row_count = col("term") == _ROW_COUNT_TERM
        candidates = updated_counts.filter(
            is_row_count | (col("n_rows") >= rule.min_rows)
        )
        ranked_df = candidates.orderBy(
            is_row_count.desc(), desc(col("n0") + col("n1")), "term"
        )
        top_terms = ranked_df.take(rule.max_terms + 1)

        previous = commit_log.latest()
        term_counts = (
            {**previous["terms"], _ROW_COUNT_TERM: previous["class_rows"]}
            if previous
            else {_ROW_COUNT_TERM: [0, 0]}
        )
        term_counts.update({row.term: [row.n0, row.n1] for row in top_terms})
        class_counts = term_counts.pop(_ROW_COUNT_TERM)
        terms = dict(
            sorted(term_counts.items(), key=lambda entry: (-sum(entry[1]), entry[0]))[
                : rule.max_terms
            ]
        )
        cleaner_config = {
            "stop_words": sorted(cleaner.stop_words),
            "whole_links": cleaner.whole_links,
        }
        commit_log.commit(
            {
                "batch_id": batch_id,
                "class_rows": class_counts,
                "terms": terms,
                **cleaner_config,
            },
            after=previous,
        )

    return runtime.start(
        spark,
        counts.writeStream.outputMode("update").foreachBatch(publish_model),
        output,
        trigger,
    )


def load_naive_bayes(spark: SparkSession, output: str) -> NaiveBayes:
    """Load the latest published model. Its ``log_odds`` can be saved for use by the streaming jobs."""
    commit = CommitLog(spark, f"{output}/model").latest()
    if commit is None:
        raise FileNotFoundError(f"No model has been published in {output} yet.")
    cleaner = Cleaner(frozenset(commit["stop_words"]), commit["whole_links"])
    return NaiveBayes(
        cleaner, dict(zip((0.0, 1.0), commit["class_rows"])), commit["terms"]
    )


def read_naive_bayes(spark: SparkSession, output: str) -> DataFrame:
    """Return each term's per-class counts ``n0`` and ``n1``, its log-odds ``weight`` and the model ``intercept``."""
    model = load_naive_bayes(spark, output)
    intercept = model.log_prior(1) - model.log_prior(0)
    weights = [
        positive - negative
        for negative, positive in zip(
            model.log_likelihoods(0), model.log_likelihoods(1)
        )
    ]
    rows = [
        (term, *counts, weight, intercept)
        for (term, counts), weight in zip(model.occurrences.items(), weights)
    ]
    return create_local_df(
        spark,
        rows,
        "term string, n0 bigint, n1 bigint, weight double, intercept double",
    )
