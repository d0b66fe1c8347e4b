"""Audit sheets as people hand them back: ``text,pred,hand`` files whose quoted texts may span lines.

Spark's own reader guesses where quoting is faulty. Here the rule is fixed: a field that opens with a double quote
runs to its closing quote, or else to the end of the file, and any other quote or backslash is plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from moodstream.sources.csv_records import parse_decimal

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``day, text, pred, hand`` for each record of the files under ``path``, with one task for each file.

    ``day`` comes from a folder named ``day=YYYY-MM-DD`` and is null without one. Each file's first line is
    skipped, and so are empty lines. Missing fields and bad numbers are null; extra fields are ignored.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    day = regexp_extract(
        "_metadata.file_path", r"/day=(\d{4}-\d\d-\d\d)/[^/]*$", 1
    ).try_cast("date")
    body = regexp_replace("value", r"\A[^\n]*+\n?", "")
    records = files.select(
        day.alias("day"),
        explode(regexp_extract_all(body, lit(_RECORD), 0)).alias("record"),
    )
    fields = regexp_extract_all(concat(lit(","), "record"), lit(rf"\G,({_FIELD})"), 1)
    text, prediction, label = (_unquote(get("fields", index)) for index in range(3))
    return records.select("day", fields.alias("fields")).select(
        "day",
        text.alias("text"),
        parse_decimal(prediction).alias("pred"),
        parse_decimal(label).alias("hand"),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, f'^"({_QUOTED_CONTENT})', 1), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unescaped).otherwise(field)
