"""Versioned Parquet tables with atomic, crash-safe updates.

Plain Parquet has no atomic update, so data is always written to a new directory. A small commit file,
written last, lists the directories (parts) that make up the table. Each table has a single writer.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodstream.execution import estimate_size_bytes
from moodstream.sources.folders import Folder

KEPT_VERSIONS = 10


class CommitLog:
    """A log of small, sequentially numbered JSON commits. The latest holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._written: list[str] = []

    def latest(self) -> dict[str, Any] | None:
        names = self._folder.names()
        return json.loads(self._folder.read_text(names[-1])) if names else None

    def kept(self) -> list[dict[str, Any]]:
        """Return the last ``KEPT_VERSIONS`` commits plus the one before, which an in-flight read may still use."""
        return [
            json.loads(self._folder.read_text(name))
            for name in self._folder.names()[-KEPT_VERSIONS - 1 :]
        ]

    def expired_paths(self) -> list[str]:
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.names()[: -KEPT_VERSIONS - 1]
        ]

    def expired_documents(self) -> list[dict[str, Any]]:
        return [
            json.loads(self._folder.read_text(name))
            for name in self._folder.names()[: -KEPT_VERSIONS - 1]
        ]

    def commit(
        self, content: dict[str, Any], after: dict[str, Any] | None
    ) -> dict[str, Any]:
        """Write and return the version that follows ``after``. Fails if another writer already committed it."""
        document = {**content, "version": after["version"] + 1 if after else 0}
        name = f"{document['version']:012d}.json"
        self._folder.publish(name, json.dumps(document).encode())
        self._written.append(name)
        if len(self._written) > KEPT_VERSIONS:
            self._folder.discard(self._written.pop(0))
        return document


class VersionedTable:
    """A Parquet table whose data and commit metadata (``note``) are updated together atomically.

    ``combine`` reduces rows with the same key to one, for example by summing counts or keeping the
    latest record. Its result must not depend on how the rows are batched. Superseded parts written by
    this instance are deleted ``KEPT_VERSIONS`` commits later, so in-flight reads can finish. Parts from
    earlier runs are not deleted; ``expired_paths`` lists them for external cleanup.
    Each part is partitioned on disk by the ``partition_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._partition_by = partition_by
        self._combine = combine
        self._log = CommitLog(spark, f"{path}/commits")
        self._data = Folder(spark, f"{path}/data")
        self._written: set[str] = set()
        self._superseded: list[list[str]] = []

    def note(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        head = self._log.latest()
        return head["note"] if head else {}

    def read(self) -> DataFrame:
        head = self._log.latest()
        if head is None:
            raise FileNotFoundError(
                f"Nothing has been committed to {self._data.path} yet."
            )
        rows = self._scan(head["parts"], StructType.fromJson(head["schema"]))
        return rows if len(head["parts"]) == 1 else self._combine(rows)

    def expired_paths(self) -> list[str]:
        """List the parts referenced only by expired commits, then those commits. All are safe to delete at any time."""

        def get_part_names(commits: list[dict[str, Any]]) -> set[str]:
            return {part["name"] for commit in commits for part in commit["parts"]}

        unreferenced = get_part_names(self._log.expired_documents()) - get_part_names(
            self._log.kept()
        )
        part_paths = [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name in unreferenced
        ]
        return [*part_paths, *self._log.expired_paths()]

    def replace(self, rows: DataFrame, note: dict[str, Any]) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, note, self._log.latest(), kept=[], n_updates=1)

    def merge(self, changes: DataFrame, note: dict[str, Any]) -> None:
        """Merge ``changes`` into the table and compact it, so readers get a single, fully combined part."""
        head = self._log.latest()
        self._fold(changes, note, head, n_kept=0)

    def upsert(
        self, changes: DataFrame, note: dict[str, Any], settled_bytes: float = math.inf
    ) -> None:
        """Upsert ``changes`` without rewriting the whole table each time.

        Recent parts are compacted in tiers whose update counts are powers of two. After ``n`` updates, both
        the rewrites per row and the parts per read are at most ``log2(n) + 1``. A part that has reached
        ``settled_bytes`` is never rewritten, which suits append-only tables.
        """
        head = self._log.latest()
        parts = head["parts"] if head else []
        n_kept, n_updates = len(parts), 1
        while n_kept and parts[n_kept - 1]["n_updates"] <= n_updates:
            if parts[n_kept - 1].get("n_bytes", 0) >= settled_bytes:
                break
            n_kept -= 1
            n_updates += parts[n_kept]["n_updates"]
        self._fold(changes, note, head, n_kept)

    def _fold(
        self, changes: DataFrame, note: dict[str, Any], head: dict | None, n_kept: int
    ) -> None:
        parts = head["parts"] if head else []
        retained = parts[:n_kept]
        to_compact = parts[n_kept:]
        rows = (
            self._scan(to_compact, changes.schema).unionByName(changes)
            if to_compact
            else changes
        )
        self._commit(
            self._combine(rows),
            note,
            head,
            retained,
            1 + sum(part["n_updates"] for part in to_compact),
        )

    def _commit(
        self,
        rows: DataFrame,
        note: dict[str, Any],
        head: dict | None,
        kept: list[dict],
        n_updates: int,
    ) -> None:
        name = uuid.uuid4().hex
        output_df = (
            rows.hint("rebalance", *self._partition_by) if self._partition_by else rows
        )
        output_df.write.parquet(
            f"{self._data.path}/{name}", partitionBy=list(self._partition_by) or None
        )
        parts = [
            *kept,
            {
                "name": name,
                "n_updates": n_updates,
                "n_bytes": estimate_size_bytes(self._part(name, rows.schema)),
            },
        ]
        self._log.commit(
            {"parts": parts, "schema": rows.schema.jsonValue(), "note": note},
            after=head,
        )

        self._written.add(name)
        self._superseded.append(
            [part["name"] for part in head["parts"][len(kept) :]] if head else []
        )
        if len(self._superseded) > KEPT_VERSIONS:
            for expired_part in self._written.intersection(self._superseded.pop(0)):
                self._data.discard(expired_part)
                self._written.remove(expired_part)

    def _scan(self, parts: list[dict], schema: StructType) -> DataFrame:
        return reduce(
            DataFrame.union, (self._part(part["name"], schema) for part in parts)
        )

    def _part(self, name: str, schema: StructType) -> DataFrame:
        return (
            self._spark.read.schema(schema)
            .parquet(f"{self._data.path}/{name}")
            .select(*schema.names)
        )
