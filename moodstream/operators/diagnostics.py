"""Model diagnostics on real text: feature contributions, vocabulary coverage and disagreement between models."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from moodstream.execution import collect_bounded, create_local_df, materialize
from moodstream.functions.arrays import occurrences
from moodstream.functions.lookups import constant_array, vocabulary_indices
from moodstream.functions.numbers import to_decimal
from moodstream.functions.times import utc_day
from moodstream.functions.tokens import Cleaner
from moodstream.models.catalog import ModelCatalog, PublishedModel
from moodstream.models.learners import filter_valid_classes
from moodstream.models.linear import LinearModel, margins, text_margins, predict_label
from moodstream.operators.deliveries import get_first_deliveries
from moodstream.operators.metrics import weighted_scores
from moodstream.operators.words import filter_rows_with_tokens

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def score_with_known_count(
    df: DataFrame, model: LinearModel, text: str = "value"
) -> DataFrame:
    """Score rows like ``model.score`` and add ``n_known``, the number of in-vocabulary token occurrences."""
    weights = array_compact(
        transform(model.cleaner.words(col(text)), model.weight_lookup())
    )
    margin = aggregate(
        "weights", lit(model.intercept), lambda acc, weight: acc + weight
    )
    scored = df.withColumn("weights", weights).withColumns(
        {"n_known": size("weights"), "margin": margin}
    )
    return scored.withColumn("predicted", predict_label(col("margin"))).drop("weights")


def margins_by_model(
    df: DataFrame,
    published: Sequence[PublishedModel],
    *keep_cols: str,
    text: str = "text",
) -> DataFrame:
    """Return one row per input row and model, with ``model_id`` and ``margin``. The text is cleaned only once."""
    model_margins = text_margins([entry.model for entry in published], col(text))
    scored = df.select(
        *keep_cols, posexplode(model_margins).alias("position", "margin")
    )
    model_id = get(
        constant_array((entry.model_id for entry in published), "bigint"),
        col("position"),
    )
    return scored.select(*keep_cols, model_id.alias("model_id"), "margin")


def evaluate_models(
    models: Sequence[LinearModel], df: DataFrame, label_col: str = "class"
) -> list[tuple[int, float | None]]:
    """Return the labelled row count and weighted F1 for each model, in a single pass over ``text``."""
    scored = df.select(
        label_col,
        posexplode(text_margins(models, col("text"))).alias("model", "margin"),
    )
    scores = weighted_scores(
        scored.withColumn("predicted", predict_label(col("margin"))),
        label_col,
        "predicted",
        by=["model"],
    )
    results = {
        row.model: (row.n_used, row.weighted_f1)
        for row in collect_bounded(scores, len(models), "models")
    }
    return [results.get(index, (0, None)) for index in range(len(models))]


def explain_predictions(posts: DataFrame, model: LinearModel, k: int = 3) -> DataFrame:
    """Return the ``k`` terms with the largest absolute contribution to each post's margin.

    Terms are ranked within each row, so only ``k`` terms per post are shuffled.
    """
    terms, term_weights = (
        zip(*sorted(model.usable_weights.items())) if model.usable_weights else ((), ())
    )
    weights = constant_array(term_weights, "double")

    def compute_contribution(index: Column) -> Column:
        amount = get(weights, index) * occurrences(col("known"), index)
        return struct(
            (-F.abs(amount)).alias("weakness"),
            index.alias("index"),
            amount.alias("amount"),
        )

    margin = aggregate(
        "known", lit(model.intercept), lambda acc, index: acc + get(weights, index)
    )
    top_terms = F.slice(
        sort_array(transform(array_distinct("known"), compute_contribution)), 1, k
    )
    explained = posts.withColumn(
        "known", vocabulary_indices(terms, model.cleaner.words(col("value")))
    ).select(
        "post_id",
        "received_at",
        predict_label(margin).alias("predicted"),
        top_terms.alias("strongest"),
    )
    exploded = get_first_deliveries(explained).select(
        "*", posexplode("strongest").alias("position", "entry")
    )
    return exploded.select(
        "post_id",
        (col("position") + 1).alias("rank"),
        get(constant_array(terms, "string"), col("entry.index")).alias("term"),
        col("entry.amount").alias("contribution"),
        "predicted",
    )


def vocabulary_coverage(posts: DataFrame, model: LinearModel) -> DataFrame:
    """Report daily token coverage, distinct out-of-vocabulary (OOV) words and posts with only OOV tokens.

    Post-level and word-level metrics are computed in one pass. Each post is counted on the row of its first
    OOV word, or a null word if it has none. Grouping by day and word then gives one row per distinct OOV word.
    """
    get_weight = model.weight_lookup()
    tokenized = posts.withColumn("tokens", model.cleaner.tokens(col("value"))).select(
        utc_day(col("received_at")).alias("day"),
        size("tokens").alias("n_tokens"),
        F.filter("tokens", lambda token: get_weight(token).isNull()).alias("unknown"),
    )
    oov_words = tokenized.select(
        "day",
        "n_tokens",
        (col("n_tokens") - size("unknown")).alias("n_known"),
        posexplode_outer("unknown").alias("position", "word"),
    )
    is_first_row = coalesce("position", lit(0)) == 0
    has_tokens = col("n_tokens") > 0
    aggregates = {
        "n_rows": count_if(is_first_row),
        "n_tokenless": count_if(~has_tokens),
        "n_blind": count_if(is_first_row & has_tokens & (col("n_known") == 0)),
        "n_tokens": F.sum(when(is_first_row, col("n_tokens")).otherwise(0)),
        "n_known": F.sum(when(is_first_row, col("n_known")).otherwise(0)),
    }
    daily_counts = (
        oov_words.groupBy("day", "word")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            count("word").alias("n_unknown_words"),
        )
    )
    return daily_counts.withColumn("coverage", try_divide("n_known", "n_tokens")).drop(
        "n_known"
    )


def margin_quantiles(
    posts: DataFrame,
    model: LinearModel,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate daily margin quantiles, with a rank error of at most ``n_rows / accuracy``."""
    levels = constant_array(quantiles, "double")
    daily_quantiles = (
        model.score_nonempty(posts)
        .groupBy(utc_day(col("received_at")).alias("day"))
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("margin", list(quantiles), accuracy).alias("margins"),
        )
    )
    exploded = daily_quantiles.select(
        "day", "n_rows", posexplode("margins").alias("position", "margin")
    )
    return exploded.select(
        "day", get(levels, col("position")).alias("q"), "n_rows", "margin"
    )


def model_disagreement(posts: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Count the predictions that change in each direction for every pair of older and newer models.

    Posts are first aggregated into counts per prediction vector, so the feed is cleaned once and the pairwise
    comparison does not grow with feed size. Each model group appends its predictions to those of earlier groups.
    """
    empty_predictions = array().cast("array<boolean>").alias("positive")
    tokenized = filter_rows_with_tokens(posts, catalog.cleaner).select(
        "words", empty_predictions
    )
    model_ids: list[int] = []
    for group in catalog.groups():
        if model_ids:
            tokenized = materialize(tokenized, "verdict-patterns")
        predictions = transform(
            margins([entry.model for entry in group], col("words")),
            lambda margin: margin > 0,
        )
        tokenized = tokenized.withColumn("positive", concat("positive", predictions))
        model_ids += [entry.model_id for entry in group]
    vector_counts = tokenized.groupBy("positive").count()
    # A zero-count placeholder keeps every model pair in the report when the feed is empty.
    placeholder = create_local_df(
        posts.sparkSession,
        [([False] * len(model_ids), 0)],
        "positive array<boolean>, count bigint",
    )

    ids = constant_array(model_ids, "bigint")
    model_pairs = (
        vector_counts.unionByName(placeholder)
        .select("*", posexplode_outer("positive").alias("old", "was_positive"))
        .select("*", posexplode_outer("positive").alias("new", "is_positive"))
        .filter(col("old") < col("new"))
    )
    was_positive = col("was_positive")
    is_positive = col("is_positive")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return model_pairs.groupBy(
        get(ids, "old").alias("old_model"), get(ids, "new").alias("new_model")
    ).agg(
        F.sum("count").alias("n_rows"),
        count_where(~was_positive & is_positive).alias("to_positive"),
        count_where(was_positive & ~is_positive).alias("to_negative"),
        try_divide(count_where(was_positive == is_positive), F.sum("count")).alias(
            "agreement"
        ),
    )


def stop_word_candidates(
    corpus: DataFrame,
    cleaner: Cleaner,
    min_rows: int = 5,
    min_share: Fraction = Fraction(1, 200),
    max_deviation: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Find frequent, sentiment-neutral words that could be used as stop words.

    A word must appear in at least ``min_rows`` posts and ``min_share`` of all posts, with a positive share
    within ``max_deviation`` of the corpus's. Thresholds are inclusive and compared using exact integer arithmetic.
    """
    labelled = filter_valid_classes(corpus)
    aggregates = [
        count("*").alias("n_rows"),
        count_if(col("class") == 1).alias("n_positive"),
    ]
    total_rows, total_positive = (
        to_decimal(lit(total)) for total in labelled.agg(*aggregates).first()
    )
    distinct_words = explode(array_distinct(cleaner.tokens(col("text")))).alias("word")
    word_stats = (
        labelled.select("class", distinct_words).groupBy("word").agg(*aggregates)
    )

    n_rows = to_decimal(col("n_rows"))
    n_positive = to_decimal(col("n_positive"))
    is_common = (n_rows >= min_rows) & (
        n_rows * min_share.denominator >= total_rows * min_share.numerator
    )
    scaled_deviation = F.abs(n_positive * total_rows - total_positive * n_rows)
    is_neutral = (
        scaled_deviation * max_deviation.denominator
        <= n_rows * total_rows * max_deviation.numerator
    )
    return word_stats.filter(is_common & is_neutral).select(
        "word", "n_rows", (col("n_positive") / col("n_rows")).alias("positive_share")
    )
