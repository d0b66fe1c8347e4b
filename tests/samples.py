"""Sample test data. All posts, accounts and addresses are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moodstream.execution import create_local_df
from moodstream.sources.tables import SCHEMAS

STOP_WORDS = frozenset({"the", "this", "is", "not", "and", "don", "a"})
START = datetime(2024, 3, 1, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "this is the",
    "ok :)",
    "@bob",
    "null",
    "NaN",
    '"good", she said, "film"',
    '  good, with "quotes" and \\ backslash\\',
    "#good film",
    "good\nbad\r\nfilm\rplot\n",
    "\rgood\tfilm\t",
    "abc@ def @@ghi @\njkl mail bob@example.com @",
    "https://www.example.com/good see HTTP://example.com/bad xwww.film.org",
    "page#top great#a#b ##day @Bob_1 (@ann) #good film",
    "Café WOW 100% İstanbul \u212aelvin ΟΔΟΣ naïve 😀 今日は a_ _b",
    "good " * 3000 + "bad",
    "x" * 5000,
]
FUZZ_FRAGMENTS = [
    *"@@@###    __..,'\"/:\\\n\r\t\v\f\x85  ́️12aIé今😀𝐀\u212aİ",
    *("good", "BAD", "the", "Film", "ab", "xyz", "http://", "https://", "www.", "WWW."),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def generate_fuzzed_texts(n_texts: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randint(1, 14)))
        for _ in range(n_texts)
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def make_post(post_id: int | None, value: str | None, **offset: float) -> tuple:
    """Return a ``posts`` row whose arrival time equals its event time."""
    return post_id, 1, timestamp_at(**offset), timestamp_at(**offset), value


def write_parquet(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(directory: Path, tables: Mapping[str, Iterable[Sequence]]) -> None:
    for name, rows in tables.items():
        write_parquet(directory / f"{name}.parquet", name, rows)


def make_separable_corpus(n_rows: int = 300) -> list[tuple]:
    """Return labelled posts whose class is determined by one word, plus rows with invalid or missing labels."""
    word_by_label = {0.0: "bad", 1.0: "good", 2.0: "report"}
    rng = random.Random(3)
    rows = [
        (
            i,
            label,
            f"{word_by_label[label]} {rng.choice(['film', 'plot', 'cast'])} the {word_by_label[label]}",
        )
        for i, label in enumerate(rng.choices(list(word_by_label), [4, 5, 2], k=n_rows))
    ]
    return [
        *rows,
        (-1, None, "good"),
        (-2, 0.5, "bad"),
        (-3, 11.0, None),
        (-4, float("nan"), "bad"),
    ]


def make_skewed_tables() -> dict[str, list[tuple]]:
    """Return small skewed tables in which one post, one author and one text each account for a third of the rows."""
    rng = random.Random(7)
    words = [
        "good",
        "bad",
        "film",
        "plot",
        "dull",
        "fine",
        "the",
        "#fun",
        "@ann",
        "Cast!",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzzed_texts(120),
        *(" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(400)),
    ]

    posts, log = [], []
    for post_id, text in enumerate(texts):
        # Day 3 has no posts, and arrival times fall on hour and day boundaries.
        received_at = timestamp_at(
            days=rng.choice([0, 1, 1, 2, 4]),
            hours=rng.choice([0, 5, 6, 23]),
            minutes=rng.choice([0, 7, 59]),
        )
        delay = rng.choice([0, 0, 0, 30, 60, 61, -60, -61, 3000, None])
        posted_at = None if delay is None else received_at - timedelta(minutes=delay)
        posts.append(
            (post_id, rng.choice([1, 1, 2, 3, 4, None]), posted_at, received_at, text)
        )
        if post_id % 5 == 0:
            redelivered_at = received_at + timedelta(minutes=20)
            posts.append(
                (
                    post_id,
                    rng.choice([2, None]),
                    posted_at,
                    redelivered_at,
                    rng.choice(texts),
                )
            )
        for _ in range(rng.choice([0, 1, 1, 2])):
            latency = timedelta(
                microseconds=rng.choice([-1, 0, 5_000_000, 600_000_000, 600_000_001])
            )
            log.append((post_id, received_at + latency, rng.choice([0.0, 1.0, None])))
    posts += [make_post(9001, "bad bad film #fun", days=1, hours=7)] * 300 + [
        make_post(9002, None, days=-1)
    ]
    log += [(9001, timestamp_at(days=1, hours=7, minutes=1), 0.0)] * 2 + [
        (9999, timestamp_at(days=1), 1.0)
    ]

    classes = [0.0, 0.0, 1.0, 1.0, 1.0, 2.0, None, 0.5, float("nan"), float("inf")]
    logged_predictions = [0.0, 1.0, 1.0, 3.0, None]
    numbers = ["1", " 2 ", '"3"', "1e0", "-.5", "5.", "1e999", "NaN", "1d", "0x1"]
    fields = [*numbers, "", '""', '"a,""b"""', '"open', '"a"b', 'x"y', " "]
    records = [
        ",".join(rng.choices(fields, k=rng.choice([1, 2, 3, 3, 3, 4])))
        for _ in range(400)
    ]
    lines = ["header", "", "  ", *records]
    numbered_lines = [
        (i % 2, i // 2 + 1, line) for i, line in enumerate(["header", *lines])
    ]
    multiline_cases = [
        '"two\nlines",1,1',
        '"looks like\nx,0,1\na record",0,0',
        'a"b\\,1,0,"note\n""x"""',
        ",1,1",
        "",
        "x,1",
    ]
    well_quoted_records = [
        record for record in records if '"open' not in record and '"a"b' not in record
    ]
    sheets = [
        "text,pred,hand\n"
        + "\n".join(multiline_cases + well_quoted_records[:100])
        + "\n",
        "\ufefftext,pred,hand\r\n"
        + "\r\n".join(well_quoted_records[100:] + multiline_cases),
        'text,pred,hand\na,0,"0"',
        'text,pred,hand\na,1,0\n"cut off,1,1\nb,1,1',
        "text,pred,hand\nunlabelled,1,\n",
        "text,pred,hand",
        "",
    ]
    weights = {
        "good": 1.0,
        "bad": -1.0,
        "film": 0.25,
        "dull": -0.5,
        "the": 9.0,
        "cast": 0.0,
    }
    return {
        "posts": posts,
        "prediction_log": log,
        "labelled_posts": [
            (3 * i - 50, rng.choice(classes), text)
            for i, text in enumerate(texts + ["good film"] * 270)
        ],
        "audit_sheet": [
            (
                rng.choice([None, 9001, 9999, i]),
                text,
                rng.choice(logged_predictions),
                rng.choice(classes),
            )
            for i, text in enumerate(texts)
        ],
        "corpus_lines": numbered_lines,
        "audit_lines": numbered_lines,
        "filled_sheets": [
            (key, timestamp_at(days=key // 2).date(), sheet)
            for key, sheet in enumerate([*sheets, sheets[0]])
        ],
        "saved_models": [
            (2, timestamp_at(hours=6), 0.0),
            (5, timestamp_at(days=1, hours=5), -0.5),
            (7, timestamp_at(days=1, hours=5), 0.5),
            (9, timestamp_at(days=1), -0.25),
        ],
        "model_terms": [
            *((2, term, -weight) for term, weight in weights.items()),
            (7, "plot", -2.0),
            *((9, term, weight) for term, weight in weights.items()),
            (99, "good", 5.0),
        ],
        "stop_words": [(word,) for word in STOP_WORDS],
        "custom_stop_lines": list(
            enumerate(["", " Film ", "didn't", "café", "plot, cast", "film"], start=1)
        ),
        "embeddings": [
            (1, [1.0, 5.0, None]),
            (2, [3.0, 5.0, float("nan"), 2.0]),
            (3, [float("inf")]),
            (4, []),
            (5, None),
            (6, [1.5, 5.0]),
        ],
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC and nulls last."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )
