"""Small test datasets for the corpus tests. All prose, chats and pages here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodstream.execution import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za én öl ñu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "é" * 70,
    "a\x00b c\x0bd\x0ce\rf",
    "😀 漢字 かな ▁x  y   ",
    "x " * 300,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "group",
    "chunk",
    "arc",
    "cell",
    "content",
    "before",
    "rank",
    "stretch",
    "verdict",
    "owner",
    "numbers",
    "copy",
    "line",
    "payload",
    "digest",
    "size",
    "part",
    "kept",
    "count",
    "words",
    "id",
    "position",
    "text_hash",
    "Document",
)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int, line_words: int = 20) -> str:
    """Generate lines of synthetic words, each line ending in a full stop."""
    tokens = words(seed, n_words)
    return "\n".join(
        " ".join(tokens[start : start + line_words]) + "."
        for start in range(0, n_words, line_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: int = 0) -> str:
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with three partitions and extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def keeps_clashing_columns(row) -> bool:
    return all(row[name] == f"own {name}" for name in CONFLICTING_COLUMN_NAMES)


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a duplicate row, and a row with a null id."""
    duplicate_row = (first_id + len(EDGE_CASE_TEXTS), generate_text(991, 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text(992, 60)),
    ]


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
