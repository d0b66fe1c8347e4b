"""Spark session setup, temporary config overrides and scratch directories on shared storage."""

from __future__ import annotations

import functools
import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from moodstream.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# For sessions whose streams checkpoint to local disk, where Hadoop's default rename spawns several processes.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# Disable PySpark's call-site capture for error messages, which costs several JVM calls per column expression.
FAST_PLANNING_CONF = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


def build_session(app_name: str = "moodstream") -> SparkSession:
    """Get or create the session for a CLI run. Master, memory and storage settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(map=FAST_PLANNING_CONF)
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory accessible to all executors. It is deleted when the application exits."""
    path = f"{_shared_scratch_root(spark).rstrip('/')}/moodstream-{label}-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


def distribute_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so that tasks can import it."""
    sc = spark.sparkContext
    zip_name = f"moodstream-{sc.applicationId}.zip"
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith(zip_name) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    folder = Folder(spark, create_scratch_dir(spark, "code"))
    folder.publish(zip_name, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{zip_name}")


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _local_scratch_root()


@functools.cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="moodstream-")
