"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer

from moodstream import LinearModel, cli
from moodstream.execution import create_local_df
from moodstream.jobs import repairs
from moodstream.models import learners
from moodstream.sources import csv_files
from moodstream.streaming import compaction, monitor
from tests import samples
from tests.samples import make_post, collect_sorted_rows


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = cli.build_parser().parse_args([str(argument) for argument in argv])
        return args.run(spark, args)

    return run_command


@pytest.fixture
def corpus(spark, tmp_path):
    csv_files.write_corpus(
        samples.table(spark, "labelled_posts", samples.make_separable_corpus()),
        str(tmp_path / "corpus"),
    )
    return tmp_path / "corpus"


def test_trained_model_scores_text_file_stream(spark, run, corpus, tmp_path):
    model = tmp_path / "model"
    feed = tmp_path / "feed"
    output = tmp_path / "output"
    (tmp_path / "stop.txt").write_text("The\nplot, cast\n")
    run("train", corpus, model, "--stop-words", tmp_path / "stop.txt")
    assert set(LinearModel.load(spark, str(model)).weights) == {"good", "bad", "film"}

    feed.mkdir()
    (feed / "posts.txt").write_text("Good, good!\nthe plot\nbad bad bad\n")
    run("live", feed, model, output, "--once")
    assert collect_sorted_rows(
        monitor.read_monitor(spark, str(output)), "value", "predicted", "word", "count"
    ) == [
        ("Good, good!", 1.0, None, None),
        ("bad bad bad", 0.0, None, None),
        (None, None, "bad", 3),
        (None, None, "good", 2),
    ]
    run("compact", output / "scored", tmp_path / "table")
    compacted = compaction.read_compacted(spark, str(tmp_path / "table"))
    assert collect_sorted_rows(compacted.filter("day is not null"), "value") == [
        ("Good, good!",),
        ("bad bad bad",),
    ]


def test_holdout_accepts_corpus_path(run, corpus):
    assert collect_sorted_rows(
        run("holdout", corpus, "--max-terms", 2), "n_terms", "weighted_f1"
    ) == [(2, 1.0)]


def test_compare_ranks_best_pair_first(run, corpus):
    ranking = run("compare", corpus).collect()
    assert [row.rank for row in ranking] == list(range(1, 13)) and ranking[
        0
    ].weighted_f1 == 1


def test_retrain_replaces_imported_pipeline_with_better_model(
    spark, run, corpus, tmp_path
):
    pipeline = tmp_path / "pipeline"
    model = tmp_path / "model"
    sheet = tmp_path / "sheet.parquet"
    flipped_labels_df = create_local_df(
        spark, [(0.0, ["good"]), (1.0, ["bad"])], "label double, tokens array<string>"
    )
    stages = [CountVectorizer(inputCol="tokens", outputCol="features"), learners.svm()]
    Pipeline(stages=stages).fit(flipped_labels_df).save(str(pipeline))
    run("adopt", pipeline, model)
    assert LinearModel.load(spark, str(model)).weights["good"] < 0

    audit_rows = [
        (post_id, text, None, label)
        for post_id, label, text in samples.make_separable_corpus(100)
    ]
    samples.write_parquet(sheet, "audit_sheet", audit_rows)
    assert run("retrain", corpus, sheet, model).first().promoted
    assert LinearModel.load(spark, str(model)).weights["good"] > 0


def test_stored_posts_are_scored_and_exported_to_audit_sheets(
    spark, run, model_path, tmp_path
):
    posts = tmp_path / "posts.parquet"
    samples.write_parquet(
        posts, "posts", [make_post(1, "good\nfilm"), make_post(2, None)]
    )
    run("score", posts, model_path, tmp_path / "scored")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "scored")), "post_id", "margin"
    ) == [(1, 1.125), (2, -0.125)]
    run("sheets", posts, model_path, tmp_path / "sheets")
    assert collect_sorted_rows(run("audit", tmp_path / "sheets")) == [
        (samples.START.date(), 1, 0, None)
    ]


def test_repair_fills_missing_predictions_and_new_table_has_no_expired_paths(
    spark, run, model_path, tmp_path, capsys
):
    posts = tmp_path / "posts.parquet"
    log = tmp_path / "log.parquet"
    output = tmp_path / "completed"
    samples.write_parquet(posts, "posts", [make_post(1, "good"), make_post(2, "good")])
    samples.write_parquet(log, "prediction_log", [(1, samples.START, 0.0)])
    run("repair", posts, log, model_path, output)
    completed = repairs.read_completed_predictions(spark, str(output))
    assert collect_sorted_rows(completed, "source", "predicted") == [
        ("log", 0.0),
        ("rescored", 1.0),
    ]
    run("expired", output)
    assert capsys.readouterr().out == ""


def test_load_reports_record_counts_by_status(run, tmp_path):
    (tmp_path / "audit.csv").write_text("text,pred,hand\na,1,1\nb,1\n")
    report = run(
        "load", tmp_path / "audit.csv", tmp_path / "loaded", "--layout", "audit"
    )
    assert collect_sorted_rows(report) == [("ok", 1), ("partial", 1)]


def test_named_query_writes_full_result(spark, run, awkward_dir, tmp_path):
    assert run("query", "top_words", awkward_dir, "--output", tmp_path / "top") is None
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_socket_source_requires_port(run, model_path, tmp_path):
    with pytest.raises(SystemExit, match="tcp://HOST:PORT"):
        run("live", "tcp://feed.example", model_path, tmp_path / "output")


@pytest.mark.parametrize("argv", [["--help"], ["query", "--help"], ["live", "--help"]])
def test_help_is_shown(argv, capsys):
    with pytest.raises(SystemExit):
        cli.main(argv)
    assert "usage: moodstream" in capsys.readouterr().out
