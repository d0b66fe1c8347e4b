"""Tests for CSV files, archives and versioned tables. Texts are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from moodstream import LinearModel
from moodstream.execution import create_local_df
from moodstream.jobs import archives, audits, loading, repairs
from moodstream.models.catalog import PublishedModel
from moodstream.session import settings
from moodstream.sources import csv_files, csv_records, csv_sheets, versioned
from moodstream.sources.versioned import CommitLog, VersionedTable
from tests import samples
from tests.samples import timestamp_at, make_post, collect_sorted_rows

FIRST_DAY = date(2024, 3, 1)
SECOND_DAY = date(2024, 3, 2)


def get_part_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_corpus_round_trips_through_csv(spark, tmp_path):
    texts = [
        text
        for text in samples.EDGE_CASE_TEXTS + samples.generate_fuzzed_texts(500)
        if text
    ]
    rows = [(2**62 + i, i % 3 / 2, text) for i, text in enumerate(texts)]
    csv_files.write_corpus(
        samples.table(spark, "labelled_posts", rows), str(tmp_path / "corpus")
    )
    assert (
        collect_sorted_rows(csv_files.read_corpus(spark, str(tmp_path / "corpus")))
        == rows
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_invalid_numbers_in_corpus_become_null(spark, tmp_path, multiline):
    lines = [
        "Id,class,text",
        "1.0,1,plain",
        "2,zz,badnum",
        "3,0",
        "4,1,p,q",
        '5,0,"p ""q"", r"',
        "x,NaN,none",
    ]
    (tmp_path / "corpus.csv").write_text("\r\n".join(lines))
    assert collect_sorted_rows(
        csv_files.read_corpus(spark, str(tmp_path), multiline)
    ) == [
        (1, 1.0, "plain"),
        (2, None, "badnum"),
        (3, 0.0, None),
        (4, 1.0, "p"),
        (5, 0.0, 'p "q", r'),
        (None, None, "none"),
    ]


def test_large_corpus_file_is_partitioned_to_default_parallelism(spark, tmp_path):
    text = "good film\n" * 100
    (tmp_path / "corpus.csv").write_text("Id,class,text\n" + f'1,0,"{text}"\n' * 30_000)
    corpus = csv_files.read_corpus(spark, str(tmp_path))
    partition_counts = corpus.groupBy(spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 30_000
    assert len(partition_counts) == spark.sparkContext.defaultParallelism


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    line_counts = {"large.csv": 3000, "small.csv": 5}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {i + 1}\n" for i in range(n_lines))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        actual = collect_sorted_rows(csv_records.read_lines(spark, str(tmp_path)))
    assert len(actual) == sum(line_counts.values())
    assert all(
        line == f"{Path(file_id).name} {line_no}" for file_id, line_no, line in actual
    )


def test_malformed_records_are_quarantined_with_raw_line(spark, tmp_path):
    (tmp_path / "corpus.csv").write_text(
        'Id,class,text\n1,0,"a, ""b"""\n\n2,x,c\n3,1,"open\n4,1,d\n'
    )
    loaded = loading.load_files(
        spark,
        str(tmp_path / "corpus.csv"),
        csv_records.CORPUS_LAYOUT,
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(loaded.records, "line_no", "id", "class", "text") == [
        (2, 1.0, 0.0, 'a, "b"'),
        (6, 4.0, 1.0, "d"),
    ]
    assert collect_sorted_rows(loaded.quarantine, "line_no", "status", "line") == [
        (4, "partial", "2,x,c"),
        (5, "broken", '3,1,"open'),
    ]


def test_audit_files_excludes_invalid_records(spark, tmp_path):
    (tmp_path / "audit.csv").write_text(
        'text,pred,hand\na,1,1\n"b, c",0,0\nd, e,1,0\n"open,1,0\nf,1,\n'
    )
    assert collect_sorted_rows(audits.audit_files(spark, str(tmp_path))) == [
        (5, 2, 1.0)
    ]


def test_sheets_are_overwritten_by_day_and_audited_after_labelling(
    spark, model, tmp_path
):
    sheets_dir = tmp_path / "sheets"
    labelled_path = tmp_path / "filled" / f"day={FIRST_DAY}" / "sheet.csv"
    labelled_path.parent.mkdir(parents=True)
    first_load = [
        make_post(1, 'good,\n"film"'),
        make_post(2, "bad"),
        make_post(3, "dull", days=1),
    ]
    audits.write_sheets(
        samples.table(spark, "posts", first_load), model, str(sheets_dir)
    )
    audits.write_sheets(
        samples.table(spark, "posts", [make_post(4, "film", days=1)]),
        model,
        str(sheets_dir),
    )
    assert collect_sorted_rows(
        audits.read_sheets(spark, str(sheets_dir)), "day", "text"
    ) == [
        (FIRST_DAY, "bad"),
        (FIRST_DAY, 'good,\n"film"'),
        (SECOND_DAY, "film"),
    ]

    [sheet_path] = (sheets_dir / f"day={FIRST_DAY}").glob("*.csv")
    with sheet_path.open(newline="") as unlabelled_file, labelled_path.open(
        "w", newline=""
    ) as labelled_file:
        header, *records = csv.reader(unlabelled_file)
        csv.writer(labelled_file).writerows(
            [header, *([text, pred, pred] for text, pred, _ in records)]
        )
    assert header == ["text", "pred", "hand"]
    assert collect_sorted_rows(
        audits.audit_sheets(spark, str(tmp_path / "filled"))
    ) == [(FIRST_DAY, 2, 2, 1.0)]


def test_quoted_sheet_fields_span_lines_until_closing_quote_or_eof(spark, tmp_path):
    records = [
        '"a\r\nb,0,0\r\n""c""",1, 0 ,"note\r\nx,1,1"',
        "",
        'plain "quote\\,"1",1e0',
        "short",
    ]
    records.append('"open,1,1\r\nd,0,0')
    (tmp_path / "sheet.csv").write_bytes(
        "\r\n".join(["\ufefftext,pred,hand", *records]).encode()
    )
    assert collect_sorted_rows(
        csv_sheets.read_records(spark, str(tmp_path)), "text", "pred", "hand"
    ) == [
        ('a\r\nb,0,0\r\n"c"', 1.0, 0.0),
        ("open,1,1\r\nd,0,0", None, None),
        ('plain "quote\\', 1.0, 1.0),
        ("short", None, None),
    ]


def test_repair_keeps_on_time_predictions_and_overwrites_table(spark, model, tmp_path):
    posts = [
        make_post(1, None),
        *[make_post(2, "good")] * 2,
        make_post(3, "good"),
        make_post(4, "the"),
        make_post(5, "bad", minutes=9),
    ]
    log = [
        *((1, timestamp_at(minutes=10), prediction) for prediction in (1.0, 0.0)),
        (2, timestamp_at(), None),
        (2, timestamp_at(minutes=10, microseconds=1), 0.0),
        (3, timestamp_at(microseconds=-1), 1.0),
        (3, timestamp_at(minutes=1), 0.0),
        (5, timestamp_at(minutes=18), 1.0),
        (5, timestamp_at(minutes=19), 0.0),
    ]
    for predictions in ([], log):
        tables = samples.table(spark, "posts", posts), samples.table(
            spark, "prediction_log", predictions
        )
        repairs.write_completed_predictions(*tables, model, str(tmp_path))
    assert collect_sorted_rows(
        repairs.read_completed_predictions(spark, str(tmp_path)),
        "post_id",
        "source",
        "predicted",
    ) == [
        (1, "log", 0.0),
        (2, "rescored", 1.0),
        (2, "rescored", 1.0),
        (3, "log", 0.0),
        (4, "tokenless", None),
        (5, "log", 1.0),
    ]


def test_backfill_does_not_rewrite_older_partitions(spark, model, tmp_path):
    posts = samples.table(
        spark,
        "posts",
        [
            make_post(1, "good"),
            make_post(2, "good", days=1),
            make_post(3, "film", days=1, hours=9),
        ],
    )
    archives.archive_scores(
        posts, PublishedModel(1, timestamp_at(), model), str(tmp_path)
    )
    original_mtimes = get_part_file_mtimes(tmp_path / f"day={FIRST_DAY}")
    always_negative_model = PublishedModel(
        2, timestamp_at(days=1, hours=5), LinearModel(model.cleaner, {}, -1.0)
    )
    for _ in range(2):
        archives.backfill_scores(posts, always_negative_model, str(tmp_path))
    summary = archives.archive_summary(archives.read_archive(spark, str(tmp_path)))
    assert collect_sorted_rows(summary) == [(FIRST_DAY, 1, 1, 1), (SECOND_DAY, 2, 2, 0)]
    assert (
        original_mtimes
        and get_part_file_mtimes(tmp_path / f"day={FIRST_DAY}") == original_mtimes
    )


def test_failed_merge_leaves_word_totals_unchanged(spark, cleaner, tmp_path):
    posts = samples.table(
        spark, "posts", [make_post(1, "good film"), make_post(2, "good plot", days=1)]
    ).repartition(2)
    totals = archives.WordTotals(spark, str(tmp_path))
    totals.merge(posts, [FIRST_DAY], cleaner)
    with pytest.raises(PySparkException):
        failing_df = posts.withColumn("value", col("value").cast("int").cast("string"))
        totals.merge(failing_df, [SECOND_DAY], cleaner)
    assert collect_sorted_rows(totals.read(), "word", "count") == [
        ("film", 1),
        ("good", 1),
    ]

    resumed = archives.WordTotals(spark, str(tmp_path))
    assert resumed.merge(posts, [FIRST_DAY, SECOND_DAY], cleaner) == {SECOND_DAY}
    assert ("good", 2, FIRST_DAY, SECOND_DAY) in collect_sorted_rows(resumed.read())


def test_upserts_compact_parts_and_delete_only_parts_from_current_run(
    spark, tmp_path, monkeypatch
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def upsert(table, batch_id):
        table.upsert(
            create_local_df(
                spark, [("all", 1), (f"own {batch_id}", 1)], "key string, n bigint"
            ),
            {"last": batch_id},
        )

    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    upsert(VersionedTable(spark, str(tmp_path), sum_by_key), 0)
    [previous_run_part] = (tmp_path / "data").iterdir()
    table = VersionedTable(spark, str(tmp_path), sum_by_key)
    for batch_id in range(1, 7):
        upsert(table, batch_id)
    assert collect_sorted_rows(table.read()) == [
        ("all", 7),
        *((f"own {batch_id}", 1) for batch_id in range(7)),
    ]
    assert len(
        {Path(file).parent for file in table.read().inputFiles()}
    ) == 3 and table.note() == {"last": 6}
    assert previous_run_part.exists() and len(list((tmp_path / "data").iterdir())) == 4


def test_expired_paths_from_previous_runs_are_listed_but_not_deleted(spark, tmp_path):
    (tmp_path / "data" / "not-of-this-table").mkdir(parents=True)
    for version in range(25):
        VersionedTable(spark, str(tmp_path)).replace(
            spark.range(version, version + 1, numPartitions=1), {}
        )
    expired = {
        Path(path) for path in VersionedTable(spark, str(tmp_path)).expired_paths()
    }
    assert all(path.exists() for path in expired)

    commits = sorted(set((tmp_path / "commits").glob("*.json")) - expired)
    parts = (
        set((tmp_path / "data").iterdir())
        - expired
        - {tmp_path / "data" / "not-of-this-table"}
    )
    assert [int(path.stem) for path in commits] == list(range(14, 25))
    assert collect_sorted_rows(spark.read.parquet(*map(str, parts))) == [
        (version,) for version in range(14, 25)
    ]


def test_commit_log_rejects_conflicting_writer(spark, tmp_path):
    first_commit = CommitLog(spark, str(tmp_path)).commit({"by": "first"}, after=None)
    with pytest.raises(FileExistsError, match="another job"):
        CommitLog(spark, str(tmp_path)).commit({"by": "second"}, after=None)
    assert CommitLog(spark, str(tmp_path)).latest() == first_commit
