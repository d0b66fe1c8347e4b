"""The command line: ``python -m moodstream COMMAND ...``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from moodstream.execution import repartition_scan
from moodstream.functions.tokens import Cleaner
from moodstream.jobs import audits, experiments, loading, publishing, repairs, reviews
from moodstream.models.calibration import CalibratedModel
from moodstream.models.linear import LinearModel
from moodstream.models.vocabulary import DEFAULT_RULE, VocabularyRule
from moodstream.plans.directory import discover_queries
from moodstream.session import build_session
from moodstream.sources import csv_files, csv_records, feeds, stop_lists
from moodstream.sources.tables import SCHEMAS
from moodstream.sources.versioned import VersionedTable
from moodstream.streaming import compaction, monitor, rankings, runtime, scoring

LAYOUTS = {"corpus": csv_records.CORPUS_LAYOUT, "audit": csv_records.AUDIT_LAYOUT}
SHOWN_ROWS = 30

Arguments = argparse.Namespace


def holdout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit the linear SVM on 80% of a corpus and report its scores on the rest."""
    return experiments.holdout_report(
        _read_corpus(spark, args),
        _build_cleaner(spark, args),
        _build_vocabulary_rule(args),
    )


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank all pairs of featuriser and learner on one hold-out split."""
    return experiments.compare_models(
        _read_corpus(spark, args), _build_cleaner(spark, args), args.max_forest_rows
    ).orderBy("rank")


def pairs(spark: SparkSession, args: Arguments) -> None:
    """Save all compared pairs, so that the live job can load whichever is chosen."""
    for by_learner in publishing.publish_candidate_models(
        _read_corpus(spark, args), _build_cleaner(spark, args), args.output
    ).values():
        print(*by_learner.values(), sep="\n")


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit the linear SVM on a whole corpus and publish it for the live jobs."""
    model = publishing.train_and_publish(
        _read_corpus(spark, args),
        _build_cleaner(spark, args),
        args.model,
        _build_vocabulary_rule(args),
    )
    print(f"Published a model of {len(model.weights)} terms at {args.model}")


def retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain with hand labels added, and publish only if that beats the current model."""
    return publishing.retrain_with_audit(
        _read_corpus(spark, args), _table(spark, args.sheet, "audit_sheet"), args.model
    )


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Publish a saved MLlib pipeline of term counts and a linear SVM as a model."""
    publishing.import_pipeline(
        spark, args.pipeline, args.model, _build_cleaner(spark, args)
    )


def score(spark: SparkSession, args: Arguments) -> None:
    """Add margin and verdict to every stored post."""
    scored = LinearModel.load(spark, args.model).score(
        _table(spark, args.posts, "posts")
    )
    scored.drop("words").write.parquet(args.output)


def sheets(spark: SparkSession, args: Arguments) -> None:
    """Write the scored posts as daily CSV sheets for labelling by hand."""
    audits.write_sheets(
        _table(spark, args.posts, "posts"),
        LinearModel.load(spark, args.model),
        args.output,
    )


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure the predictions in filled-in sheets against their hand labels, day by day."""
    return (
        audits.audit_files(spark, args.files)
        if args.single_line
        else audits.audit_sheets(spark, args.files)
    )


def reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Settle one hand label per post, write a sheet of the disputed posts, and measure the reviewers' agreement."""
    found = reviews.reconcile(_table(spark, args.sheet, "audit_sheet"), args.output)
    return (
        found.posts.groupBy("status")
        .count()
        .withColumn("agreement", lit(found.agreement).cast("double"))
    )


def shares(spark: SparkSession, args: Arguments) -> DataFrame:
    """Estimate each day's true shares of the three classes, by correcting the verdicts with hand labels."""
    posts = _table(spark, args.posts, "posts")
    sheet = _table(spark, args.sheet, "audit_sheet")
    reviews.estimate_class_proportions(
        posts, sheet, LinearModel.load(spark, args.model)
    ).write.parquet(args.output)
    return spark.read.parquet(args.output).orderBy(desc("day"), "class")


def calibrate(spark: SparkSession, args: Arguments) -> None:
    """Learn from hand labels how likely each margin is to mean positive, and save that with the model."""
    sheet = _table(spark, args.sheet, "audit_sheet")
    CalibratedModel.fit(LinearModel.load(spark, args.model), sheet).save(
        spark, args.model
    )


def probabilities(spark: SparkSession, args: Arguments) -> None:
    """Give each post that arrives in a Parquet folder its probability under a calibrated model."""
    feed = feeds.read_parquet_stream(spark, args.posts, SCHEMAS["posts"])
    trigger = runtime.AVAILABLE_NOW_TRIGGER if args.once else runtime.DEFAULT_TRIGGER
    runtime.await_all(
        [scoring.start_serving_probabilities(feed, args.model, args.output, trigger)]
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Complete a verdict log with the model's verdicts on the posts that it missed."""
    posts = _table(spark, args.posts, "posts")
    log = _table(spark, args.log, "prediction_log")
    repairs.write_completed_predictions(
        posts, log, LinearModel.load(spark, args.model), args.output
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Roll the CSV files that live scoring has finished into a table by day."""
    compaction.compact(spark, args.scored, args.output)


def expired(spark: SparkSession, args: Arguments) -> None:
    """List what earlier runs left in a table's folder and no kept version needs. Nothing is deleted."""
    for path in VersionedTable(spark, args.table).expired_paths():
        print(path)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load raw CSV files into a typed table, setting faulty records aside."""
    loaded = loading.load_files(spark, args.files, LAYOUTS[args.layout], args.output)
    return (
        loaded.records.select("status")
        .union(loaded.quarantine.select("status"))
        .groupBy("status")
        .count()
    )


def live(spark: SparkSession, args: Arguments) -> None:
    """Score a live feed into CSV files and keep its top ten words."""
    snapshots = (
        runtime.AVAILABLE_NOW_TRIGGER
        if args.once
        else runtime.processing_time_trigger(args.snapshot_seconds)
    )
    address = urlsplit(args.feed)
    if address.scheme == "tcp":
        if args.once or address.port is None:
            raise SystemExit(
                "A socket feed is given as tcp://HOST:PORT and cannot be combined with --once."
            )
        lines = feeds.read_socket_stream(spark, address.hostname, address.port)
        queries = monitor.start_landed_monitor(
            lines, args.model, args.output, snapshot_trigger=snapshots
        )
    else:
        if args.parquet:
            feed = feeds.read_parquet_stream(spark, args.feed, SCHEMAS["posts"])
        else:
            feed = feeds.read_text_stream(spark, args.feed)
        trigger = (
            runtime.AVAILABLE_NOW_TRIGGER if args.once else runtime.DEFAULT_TRIGGER
        )
        queries = monitor.start_monitor(
            feed, args.model, args.output, trigger=trigger, snapshot_trigger=snapshots
        )
    runtime.await_all(queries)


def query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a named query over a folder of tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moodstream", description="Sentiment and word statistics for short posts."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *paths: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__.replace("%", "%%"), parents=parents
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path, help=_PATH_HELP[path])
        return added

    cleaning = argparse.ArgumentParser(add_help=False)
    cleaning.add_argument(
        "--stop-words", metavar="FILE", help="a stop list in place of the English one"
    )
    cleaning.add_argument(
        "--whole-links", action="store_true", help="delete links altogether"
    )
    corpus = argparse.ArgumentParser(add_help=False)
    corpus.add_argument(
        "corpus", help="CSV files with a header and the fields id, class, text"
    )
    corpus.add_argument(
        "--single-line",
        action="store_true",
        help="no text holds a line break; reads faster",
    )
    vocabulary = argparse.ArgumentParser(add_help=False)
    vocabulary.add_argument(
        "--max-terms",
        type=int,
        default=DEFAULT_RULE.max_terms,
        help="the vocabulary's size",
    )
    vocabulary.add_argument(
        "--min-rows",
        type=int,
        default=DEFAULT_RULE.min_rows,
        help="rows that a term must be in",
    )
    following = argparse.ArgumentParser(add_help=False)
    following.add_argument(
        "--once", action="store_true", help="catch up with the folder, then stop"
    )

    command(holdout, parents=[corpus, cleaning, vocabulary])
    comparing = command(compare, parents=[corpus, cleaning])
    comparing.add_argument(
        "--max-forest-rows",
        type=int,
        help="fit the forests on a sample of about this size",
    )
    command(pairs, "output", parents=[corpus, cleaning])
    command(train, "model", parents=[corpus, cleaning, vocabulary])
    command(retrain, "sheet", "model", parents=[corpus])
    command(adopt, "pipeline", "model", parents=[cleaning])
    command(score, "posts", "model", "output")
    command(sheets, "posts", "model", "output")
    command(audit, "files").add_argument(
        "--single-line", action="store_true", help="logs of one record per line"
    )
    command(reconcile, "sheet", "output")
    command(shares, "posts", "sheet", "model", "output")
    command(calibrate, "sheet", "model")
    command(probabilities, "posts", "model", "output", parents=[following])
    command(repair, "posts", "log", "model", "output")
    command(compact, "scored", "output")
    command(expired, "table")
    command(load, "files", "output").add_argument(
        "--layout", choices=LAYOUTS, default="corpus"
    )

    watching = command(live, "feed", "model", "output", parents=[following])
    watching.add_argument(
        "--parquet",
        action="store_true",
        help="the folder receives Parquet files of posts",
    )
    watching.add_argument(
        "--snapshot-seconds", type=float, default=rankings.SNAPSHOT_SECONDS
    )

    querying = command(query)
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}: {run.__doc__}" for name, run in discover_queries().items()
    ).replace("%", "%%")
    querying.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    querying.add_argument("data_dir", help="a folder with one NAME.parquet per table")
    querying.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    report = args.run(build_session(), args)
    if report is not None:
        report.show(SHOWN_ROWS, truncate=60)


_PATH_HELP = {
    "model": "the model's folder",
    "pipeline": "a saved MLlib PipelineModel",
    "posts": "a Parquet table of posts",
    "log": "a Parquet table of post_id, scored_at and predicted",
    "scored": "the folder 'scored' in the output of the live job",
    "table": "a versioned table's folder, which holds 'commits' and 'data'",
    "sheet": "a Parquet table of post_id, text, pred and hand",
    "files": "a CSV file or a folder of them, each with a header",
    "feed": "a folder that receives text files with one post per line, or tcp://HOST:PORT",
    "output": "the folder for the results",
}


def _read_corpus(spark: SparkSession, args: Arguments) -> DataFrame:
    return csv_files.read_corpus(spark, args.corpus, multiline=not args.single_line)


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return repartition_scan(spark.read.schema(SCHEMAS[name]).parquet(path))


def _build_cleaner(spark: SparkSession, args: Arguments) -> Cleaner:
    if args.stop_words:
        return Cleaner(
            stop_lists.stop_words_from_lines(spark.read.text(args.stop_words)),
            args.whole_links,
        )
    return Cleaner(stop_lists.english_stop_words(), args.whole_links)


def _build_vocabulary_rule(args: Arguments) -> VocabularyRule:
    return VocabularyRule(args.max_terms, args.min_rows)
