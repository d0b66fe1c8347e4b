"""Storage for fitted artefacts such as models, one per directory, that can be replaced during concurrent reads.

A small manifest describes the artefact and is replaced atomically after all other files are written, so a failed
save leaves the previous version intact. Tables are written to a new subdirectory referenced by the manifest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from moodstream.sources.folders import Folder

MANIFEST = "manifest.json"
PARTS_PREFIX = "parts-"


def new_parts_name() -> str:
    return f"{PARTS_PREFIX}{uuid.uuid4().hex}"


def publish(
    spark: SparkSession, path: str, kind: str, content: Mapping[str, Any]
) -> None:
    Folder(spark, path).replace(
        MANIFEST, json.dumps({"kind": kind, **content}).encode()
    )


def read(spark: SparkSession, path: str, *kinds: str) -> dict[str, Any]:
    """Read the manifest, raising ``ValueError`` if it is missing or its kind is not in ``kinds``."""
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(MANIFEST)) if folder.has(MANIFEST) else {}
    if manifest.get("kind") not in kinds:
        raise ValueError(f"{path} holds no saved {' or '.join(kinds)}.")
    return manifest
