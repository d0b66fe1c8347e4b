"""Reference implementations of the named queries in DuckDB SQL, over views of the same tables.

The library never runs these statements. Tests use them to verify the Spark results independently.
``_shared.sql`` defines the common table expressions available to every statement.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIR = files(__name__)

# RE2 patterns substituted for $name placeholders. RE2 does not support lookarounds, so patterns capture
# any adjacent character they need to match, and the statement restores it in the replacement.
_PATTERNS = {
    "link_prefix": r"^(https?://(www\.)?|www\.)",
    "whole_link": r"(^|[^A-Za-z0-9])(?:[hH][tT][tT][pP][sS]?://|[wW]{3}\.)[^ \t\n\v\f\r]*",
    "mention": (
        r"@+(?:(?:[\p{L}\p{Nd}]\p{Mn}*|_)+|[^@\p{L}\p{Nd}_\n\r\x{85}\x{2028}\x{2029}]"
        r"[^\p{L}\p{Nd}_\n\r\x{85}\x{2028}\x{2029}]*([\p{L}\p{Nd}_]))"
    ),
    "hashtag": r"#[^ \t\n\v\f\r]*",
    "field": r'("(?:[^"]|"")*"|[^",][^,]*|)',
}


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    stems = (
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(stem for stem in stems if not stem.startswith("_"))


def load_statement(name: str) -> str:
    """Load a query's SQL, inlining patterns as literals because DuckDB recompiles non-literal ones per row."""
    shared_ctes, body = (
        _SQL_DIR.joinpath(f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("_shared", name)
    )
    literals = {key: f"'{pattern}'" for key, pattern in _PATTERNS.items()}
    return Template(f"{shared_ctes}\nSELECT * FROM (\n{body})").safe_substitute(
        literals
    )
