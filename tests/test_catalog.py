"""Tests for jobs over a catalog with far more models than are loaded at once."""

from __future__ import annotations

from itertools import combinations

import pytest

from moodstream.models.catalog import MODELS_PER_GROUP, ModelCatalog
from moodstream.plans import auditing, live, scoring
from moodstream.sources.tables import Tables
from tests import samples
from tests.samples import timestamp_at, make_post, collect_sorted_rows

MODEL_IDS = range(150)
POSTED_HOURS = (-1, 0, 1, 31, 32, 33, 64, 100, 149, 200)


@pytest.fixture(scope="module")
def many_models(tmp_path_factory):
    """Write tables with one model published per hour. Odd ids weight "film" positively, even ids negatively."""
    directory = tmp_path_factory.mktemp("many-models")
    tables = {
        "saved_models": [
            (model_id, timestamp_at(hours=model_id), 0.0) for model_id in MODEL_IDS
        ],
        "model_terms": [
            (model_id, "film", model_id % 2 - 0.5) for model_id in MODEL_IDS
        ],
        "posts": [make_post(hour, "film", hours=hour) for hour in POSTED_HOURS],
        "labelled_posts": [(1, 1.0, "film"), (2, 0.0, "plot")],
        "audit_sheet": [(1, "film", None, 1.0), (2, "plot", None, 0.0)],
        "stop_words": [],
    }
    samples.write_tables(directory, tables)
    return str(directory)


def test_models_are_loaded_in_bounded_groups(spark, many_models):
    groups = list(Tables(spark, many_models).catalog().groups())
    assert max(map(len, groups)) == MODELS_PER_GROUP
    assert [entry.model_id for group in groups for entry in group] == list(MODEL_IDS)


def test_each_post_is_scored_by_model_active_at_its_timestamp(spark, many_models):
    expected = [(hour, min(hour, 149), min(hour, 149) % 2) for hour in POSTED_HOURS[1:]]
    actual = collect_sorted_rows(
        live.stream_model_swap(spark, many_models), "post_id", "model_id", "predicted"
    )
    assert actual == [(-1, None, None), *expected]


def test_every_model_is_audited(spark, many_models):
    expected = [
        (
            (model_id, 2, 1.0, 1.0)
            if model_id % 2
            else (model_id, 2, pytest.approx(1 / 3), 0.0)
        )
        for model_id in MODEL_IDS
    ]
    assert (
        collect_sorted_rows(auditing.audit_saved_models(spark, many_models)) == expected
    )


def test_every_model_pair_is_compared(spark, many_models):
    n_posts = len(POSTED_HOURS)
    assert collect_sorted_rows(scoring.model_disagreement(spark, many_models)) == [
        (
            old,
            new,
            n_posts,
            n_posts * (old % 2 < new % 2),
            n_posts * (old % 2 > new % 2),
            old % 2 == new % 2,
        )
        for old, new in combinations(MODEL_IDS, 2)
    ]


def test_every_model_is_saved_and_loaded(spark, many_models):
    assert collect_sorted_rows(scoring.model_save_load(spark, many_models)) == [
        (model_id, 1, 0.0, model_id % 2) for model_id in MODEL_IDS
    ]


def test_backfill_uses_only_first_and_current_models(spark, many_models):
    actual = collect_sorted_rows(
        scoring.backfill_scored_archive(spark, many_models),
        "day",
        "model_id",
        "n_positive",
    )
    expected = [
        (-1, 0, 0),
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (4, 0, 0),
        (6, 149, 1),
        (8, 149, 1),
    ]
    assert actual == [(timestamp_at(days=day).date(), *rest) for day, *rest in expected]


def test_empty_catalog_has_no_current_model(spark, cleaner):
    catalog = ModelCatalog(
        samples.table(spark, "saved_models", []),
        samples.table(spark, "model_terms", []),
        cleaner,
    )
    assert list(catalog.groups()) == [[]]
    with pytest.raises(LookupError, match="No model"):
        catalog.current()
