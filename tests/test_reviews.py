"""Check label reconciliation, corrected shares and calibration against hand-computed or pure Python results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from moodstream import LinearModel, cli
from moodstream.execution import create_local_df
from moodstream.jobs import reviews
from moodstream.models.calibration import CalibratedModel, Calibration
from moodstream.plans import live
from moodstream.sources.tables import Tables
from moodstream.streaming import scoring
from tests import brute_force, samples
from tests.samples import timestamp_at, make_post, collect_sorted_rows


def make_review_sheet(spark, labels_by_post):
    """Build a synthetic audit sheet from a mapping of post ID to reviewer labels."""
    rows = [
        (post_id, f' "post", \n{post_id}', 1.0, label)
        for post_id, labels in labels_by_post.items()
        for label in labels
    ]
    return samples.table(spark, "audit_sheet", rows)


def run(spark, *argv):
    args = cli.build_parser().parse_args([str(argument) for argument in argv])
    return args.run(spark, args)


def fit_isotonic_curve(points):
    """Fit isotonic regression with the max-min formula and return an interpolator over the distinct margins."""
    margins, inverse = np.unique([margin for margin, _ in points], return_inverse=True)
    sums, counts = (
        np.append(0, np.cumsum(np.bincount(inverse, weights)))
        for weights in ([label for _, label in points], None)
    )
    fitted_values = np.zeros(len(margins))
    for start in range(len(margins)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fitted_values[start:] = np.maximum(
            fitted_values[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return lambda margin: np.interp(margin, margins, fitted_values)


def test_reconcile_resolves_labels_and_exports_each_disputed_post_once(spark, tmp_path):
    labels = {
        1: [1.0, 1.0],
        2: [0.0, 0.0, 2.0],
        3: [0.0, 1.0, None],
        4: [None, 7.0],
        5: [2.0],
        None: [0.0, 1.0],
    }
    result = reviews.reconcile(make_review_sheet(spark, labels), str(tmp_path))
    assert collect_sorted_rows(
        result.posts, "post_id", "n_reviews", "label", "status"
    ) == [
        (1, 2, 1.0, "settled"),
        (2, 3, 0.0, "settled"),
        (3, 2, None, "disputed"),
        (4, 0, None, "unreviewed"),
        (5, 1, 2.0, "settled"),
    ]
    # Seven pairable reviews with class counts of 3, 3 and 1; posts 2 and 3 each add 2 to the disagreement.
    assert result.agreement == pytest.approx(1 - 6 * 4 / (49 - 9 - 9 - 1))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "labels"))) == [
        (1, 1.0, 2),
        (2, 0.0, 3),
        (5, 2.0, 1),
    ]
    assert collect_sorted_rows(reviews.read_disputed(spark, str(tmp_path))) == [
        (3, ' "post", \n3', 1.0, None)
    ]


@pytest.mark.parametrize(
    ("hands", "agreement"),
    [
        ({}, None),
        ({1: [1.0, 1.0], 2: [0.0]}, None),
        ({1: [1.0, 1.0], 2: [0.0, 0.0]}, 1.0),
    ],
)
def test_agreement_requires_two_classes_among_repeated_reviews(spark, hands, agreement):
    assert (
        reviews.reviewer_agreement(
            reviews.resolve_labels(make_review_sheet(spark, hands))
        )
        == agreement
    )


def test_share_correction_is_stratified_by_predicted_class(spark, model_path, tmp_path):
    posts = [make_post(post_id, "good") for post_id in range(6)] + [
        make_post(post_id, "bad") for post_id in range(6, 10)
    ]
    posts += [
        make_post(0, "bad", days=1),
        make_post(20, "the"),
        make_post(20, "good", hours=1),
        make_post(30, "good", days=1),
    ]
    labels = {
        0: [1.0],
        1: [1.0, 1.0, 0.0],
        2: [2.0],
        3: [0.0, 1.0],
        6: [0.0],
        7: [0.0],
        20: [1.0],
        30: [2.0],
        99: [1.0],
    }
    samples.table(spark, "posts", posts).write.parquet(str(tmp_path / "posts"))
    make_review_sheet(spark, labels).write.parquet(str(tmp_path / "sheet"))
    report_df = run(
        spark,
        "shares",
        tmp_path / "posts",
        tmp_path / "sheet",
        model_path,
        tmp_path / "shares",
    )
    std_error = pytest.approx(math.sqrt(0.6**2 * (1 - 3 / 6) * (2 / 9) / 2))
    first_day = timestamp_at().date()
    second_day = timestamp_at(days=1).date()
    assert collect_sorted_rows(report_df) == [
        (first_day, 0.0, 10, 5, 0.4, 0.4, 0.0),
        (first_day, 1.0, 10, 5, 0.6, 0.4, std_error),
        (first_day, 2.0, 10, 5, 0.0, 0.2, std_error),
        (second_day, 0.0, 1, 1, 0.0, 0.0, None),
        (second_day, 1.0, 1, 1, 1.0, 0.0, None),
        (second_day, 2.0, 1, 1, 0.0, 1.0, None),
    ]
    status_counts_df = run(
        spark, "reconcile", tmp_path / "sheet", tmp_path / "reconciled"
    )
    assert collect_sorted_rows(status_counts_df, "status", "count") == [
        ("disputed", 1),
        ("settled", 8),
    ]


def test_calibration_matches_isotonic_regression(spark):
    rng = random.Random(1)
    margins = [rng.randrange(-40, 40) / 8 for _ in range(600)]
    points = [
        (margin, float(rng.random() < 1 / (1 + math.exp(-margin / 2))))
        for margin in margins
    ]
    train_df = create_local_df(
        spark, [*points, (9.0, 2.0), (-9.0, None)], "margin double, hand double"
    ).repartition(5)
    grid_df = spark.range(-100, 100).select((col("id") / 16).alias("margin"))
    rows = collect_sorted_rows(
        grid_df.withColumn(
            "probability", Calibration.fit(train_df).probability(grid_df.margin)
        )
    )
    curve = fit_isotonic_curve(points)
    assert [probability for _, probability in rows] == pytest.approx(
        [curve(margin) for margin, _ in rows]
    )


@pytest.mark.parametrize(
    ("points", "value"), [([], None), ([(2.0, 1.0)] * 3 + [(2.0, 0.0)], 0.75)]
)
def test_calibration_is_constant_for_single_margin_and_null_for_empty_input(
    spark, points, value
):
    calibration = Calibration.fit(
        create_local_df(spark, points, "margin double, hand double")
    )
    rows = (
        spark.range(1, 4)
        .select(calibration.probability(col("id").cast("double")))
        .collect()
    )
    assert [row[0] for row in rows] == [value] * 3


def test_calibrated_model_scores_stream_across_restart(
    spark, model, model_path, tmp_path
):
    with pytest.raises(ValueError, match="not been calibrated"):
        CalibratedModel.load(spark, model_path)
    labelled_texts = [
        ("bad", 0.0),
        ("good", 1.0),
        ("good", 1.0),
        ("good good", 0.0),
        ("good good", 1.0),
    ]
    samples.table(
        spark,
        "audit_sheet",
        [(None, text, None, label) for text, label in labelled_texts],
    ).write.parquet(str(tmp_path / "sheet"))
    run(spark, "calibrate", tmp_path / "sheet", model_path)
    assert LinearModel.load(spark, model_path) == model
    for batch in (
        [make_post(1, "bad bad"), make_post(2, "the")],
        [make_post(3, "film"), *[make_post(4, "good good good")] * 2],
    ):
        samples.table(spark, "posts", batch).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        run(
            spark,
            "probabilities",
            tmp_path / "feed",
            model_path,
            tmp_path / "output",
            "--once",
        )
    result_df = scoring.read_probabilities(spark, str(tmp_path / "output"))
    assert collect_sorted_rows(result_df, "post_id", "probability") == [
        (1, 0.0),
        (3, pytest.approx(0.525)),
        (4, 0.75),
        (4, 0.75),
    ]


def test_stored_feed_probabilities_match_python_reference(spark, data_dir):
    tables = Tables(spark, data_dir)
    model = tables.current_model()

    def tokenize(text):
        return brute_force.tokens(text, model.cleaner.stop_words)

    def compute_margin(text):
        return sum(
            (model.weights.get(token, 0.0) for token in tokenize(text)), model.intercept
        )

    audit_rows = tables.read("audit_sheet").collect()
    curve = fit_isotonic_curve(
        [
            (compute_margin(row.text), row.hand)
            for row in audit_rows
            if row.hand in (0, 1)
        ]
    )
    assert collect_sorted_rows(live.calibrate_live_model(spark, data_dir)) == [
        (
            post_id,
            received_at,
            pytest.approx(compute_margin(text)),
            pytest.approx(curve(compute_margin(text))),
        )
        for post_id, received_at, text in collect_sorted_rows(
            tables.read("posts"), "post_id", "received_at", "value"
        )
        if tokenize(text)
    ]
