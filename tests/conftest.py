from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from moodstream import Cleaner, LinearModel
from moodstream.session import LOCAL_CHECKPOINT_CONF, FAST_PLANNING_CONF
from moodstream.sources.folders import Folder
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory):
    """Create a session with a deliberately unusual time zone and locale, since results must not depend on either."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Duser.language=tr -Duser.country=TR")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=LOCAL_CHECKPOINT_CONF | FAST_PLANNING_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the test tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    samples.write_tables(folder, samples.make_skewed_tables())
    return str(folder)


@pytest.fixture(scope="session")
def cleaner() -> Cleaner:
    return Cleaner(samples.STOP_WORDS)


@pytest.fixture(scope="session")
def model(cleaner: Cleaner) -> LinearModel:
    return LinearModel(cleaner, {"good": 1.0, "bad": -1.5, "film": 0.25}, -0.125)


@pytest.fixture
def model_path(spark: SparkSession, model: LinearModel, tmp_path: Path) -> str:
    model.save(spark, str(tmp_path / "model"))
    return str(tmp_path / "model")


@pytest.fixture
def full_disk():
    """Return a context manager that simulates a full disk: ``Folder`` writes containing the given bytes fail halfway."""
    original_write = Folder._draft

    @contextmanager
    def simulate_full_disk(containing: bytes = b""):
        def failing_write(folder: Folder, files, content: bytes):
            if containing not in content:
                return original_write(folder, files, content)
            original_write(folder, files, content[: len(content) // 2])
            raise OSError("No space left on device")

        with mock.patch.object(Folder, "_draft", failing_write):
            yield

    return simulate_full_disk
