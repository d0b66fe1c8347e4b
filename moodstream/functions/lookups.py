"""Small lookup tables, such as model weights, embedded as literals in the query plan.

Looking up tokens in a literal keeps scoring stateless and row-level: there is no explode, join or
aggregation, so it never shuffles and runs unchanged on a stream. The literals are passed as JSON,
which Catalyst parses once during planning.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, crc32, from_json, get, lit, transform

from moodstream.execution import TooManyRowsError

MAX_ENTRIES = 250_000


def constant_array(values: Iterable, element_type: str) -> Column:
    values = list(values)
    _check_size(len(values))
    return _constant(values, f"array<{element_type}>")


def build_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string column in ``mapping``, returning null for missing keys.

    Spark map lookups are linear scans, so the entries are hashed into buckets of about two each and
    the key's CRC32 selects the bucket to search.
    """
    _check_size(len(mapping))
    buckets = [{} for _ in range(len(mapping) // 2 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = _constant(buckets, f"array<map<string,{value_type}>>")
    return lambda key: get(
        bucket_maps, (crc32(key.cast("binary")) % len(buckets)).cast("int")
    )[key]


def vocabulary_indices(terms: Sequence[str], words: Column) -> Column:
    """Map ``words`` to their indices in ``terms``, dropping out-of-vocabulary words."""
    return array_compact(
        transform(
            words,
            build_lookup({term: index for index, term in enumerate(terms)}, "int"),
        )
    )


def _constant(value: object, data_type: str) -> Column:
    return from_json(
        lit(json.dumps(value, separators=(",", ":"))), data_type, {"mode": "FAILFAST"}
    )


def _check_size(n_entries: int) -> None:
    if n_entries > MAX_ENTRIES:
        raise TooManyRowsError(
            f"A table sent to every task may hold {MAX_ENTRIES:,} entries, not {n_entries:,}."
        )
