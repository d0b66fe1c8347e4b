from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from moodstream.execution import create_local_df
from moodstream.operators import metrics
from moodstream.session import settings
from tests import brute_force

LABELS_SCHEMA = "hand double, pred double"


def test_weighted_scores_match_known_values(spark):
    valid_rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] * 2 + [(0.0, -0.0)] * 2 + [(0.0, 1.0)]
    invalid_rows = [(None, 1.0), (1.0, None), (float("nan"), 0.0), (0.0, float("-inf"))]
    scores = metrics.weighted_scores(
        create_local_df(spark, valid_rows + invalid_rows, LABELS_SCHEMA), "hand", "pred"
    ).first()
    assert (
        scores.n_used,
        scores.n_skipped,
        scores.tp,
        scores.fp,
        scores.fn,
        scores.tn,
    ) == (8, 4, 3, 1, 2, 2)
    assert [
        scores.weighted_f1,
        scores.weighted_precision,
        scores.weighted_recall,
        scores.accuracy,
    ] == pytest.approx([0.630952, 0.65625, 0.625, 0.625], abs=1e-6)


def test_weighted_scores_match_mllib(spark):
    rng = random.Random(5)
    df = create_local_df(
        spark,
        [(float(rng.randint(0, 3)), float(rng.randint(1, 4))) for _ in range(300)],
        LABELS_SCHEMA,
    )
    scores = metrics.weighted_scores(df, "hand", "pred").first()
    for metric, mllib_metric in [
        ("f1", "f1"),
        ("precision", "weightedPrecision"),
        ("recall", "weightedRecall"),
    ]:
        evaluator = MulticlassClassificationEvaluator(
            labelCol="hand", predictionCol="pred", metricName=mllib_metric
        )
        assert scores[f"weighted_{metric}"] == pytest.approx(evaluator.evaluate(df))


def test_weighted_scores_are_null_without_valid_rows(spark):
    scores = metrics.weighted_scores(
        create_local_df(spark, [(None, 1.0)], LABELS_SCHEMA), "hand", "pred"
    ).first()
    assert (scores.n_used, scores.n_skipped, scores.weighted_f1, scores.accuracy) == (
        0,
        1,
        None,
        None,
    )


def test_roc_auc_across_partitions_matches_brute_force(spark):
    rng = random.Random(6)
    rows = [
        ("both", float(label), rng.randint(0, 60) / 8 + label)
        for label in rng.choices([0, 1], k=800)
    ]
    df = create_local_df(
        spark, [*rows, ("one", 1.0, 0.5)], "model string, hand double, margin double"
    )
    counts = metrics.margin_counts(df, "hand", "margin", ["model"])
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 13}
    ):
        auc_by_model = dict(metrics.roc_auc(counts, "margin", ["model"]).collect())
    expected = brute_force.roc_auc(
        *([row[2] for row in rows if row[1] == label] for label in (1, 0))
    )
    assert auc_by_model == {"both": pytest.approx(expected), "one": None}
