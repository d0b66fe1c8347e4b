"""Check each deterministic named query against its reference SQL on the stored and edge-case datasets."""

from __future__ import annotations

import pytest

from moodstream.plans import sql
from moodstream.plans.directory import discover_queries
from tests import comparing, samples


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    expected = comparing.run_query(path, sql.load_statement(name))
    assert expected.num_rows > 0
    comparing.assert_same_rows(discover_queries()[name](spark, path), expected)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    """Create a data directory with models and stop word lists but no posts or labels."""
    path = tmp_path_factory.mktemp("empty")
    populated_tables = (
        "saved_models",
        "model_terms",
        "stop_words",
        "custom_stop_lines",
    )
    tables = {
        name: rows if name in populated_tables else []
        for name, rows in samples.make_skewed_tables().items()
    }
    samples.write_tables(path, tables)
    return str(path)


QUERIES_REQUIRING_TRAINING_DATA = {
    "build_vocabulary",
    "train_naive_bayes",
    "naive_bayes_holdout",
}


@pytest.mark.parametrize(
    "name", sorted(set(sql.names()) - QUERIES_REQUIRING_TRAINING_DATA)
)
def test_query_on_empty_tables(spark, empty_dir, name):
    comparing.assert_same_rows(
        discover_queries()[name](spark, empty_dir),
        comparing.run_query(empty_dir, sql.load_statement(name)),
    )


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_TRAINING_DATA))
def test_training_on_empty_tables_raises_descriptive_error(spark, empty_dir, name):
    with pytest.raises(ValueError, match="vocabulary is empty|fitted on no rows"):
        discover_queries()[name](spark, empty_dir)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
