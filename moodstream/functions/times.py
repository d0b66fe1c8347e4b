"""UTC date and time functions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: Column, period_micros: int) -> Column:
    """Return the number of ``period_micros`` periods from the Unix epoch to ``timestamp``, rounded down."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(period_micros)), lit(period_micros)
    )


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_micros(period_number(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def day_start(day: date) -> Column:
    """Return midnight UTC on ``day`` as a literal, so filters on it are pushed down to the Parquet scan."""
    return timestamp_seconds(
        lit(int(datetime.combine(day, time(), timezone.utc).timestamp()))
    )
