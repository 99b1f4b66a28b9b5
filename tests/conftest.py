"""Shared fixtures: the Spark session, three input datasets, and fault injection for table writes."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from moodtape.session import build_session
from moodtape.sources.tables import Table
from moodtape.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import INPUT_SCHEMAS, SimulatedCrash, write_tables


@pytest.fixture(scope="session", autouse=True)
def unicode_tables() -> None:
    """Warm Hypothesis's Unicode cache; in a fresh checkout the slow build would count against the first text test."""
    st.text().validate()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session whose time zone has a half-hour offset and DST, to expose code that assumes UTC.

    Compression, checksum files and verbose query plans are disabled because their overhead slows down tiny jobs.
    """
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.broadcast.compress": "false",
        "spark.shuffle.compress": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each edge-case table as three files, so rows with the same key span input partitions."""
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = awkward.tables()
    for file_index in range(3):
        write_tables(
            data_dir, **{name: rows[file_index::3] for name, rows in tables.items()}
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.fixture
def work_dir(tmp_path: Path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate full-scale DataFrames that are too large to broadcast."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_threshold)


def _crash_at_write(
    monkeypatch: pytest.MonkeyPatch, finish_write: bool, table: Table, skip: int = 0
) -> None:
    original_write = Warehouse._write
    crash_flags = iter([False] * skip + [True])

    def write_or_crash(warehouse: Warehouse, target: Table, *args, **kwargs):
        if target != table or not next(crash_flags, False):
            return original_write(warehouse, target, *args, **kwargs)
        if finish_write:
            original_write(warehouse, target, *args, **kwargs)
        raise SimulatedCrash(table.name)

    monkeypatch.setattr(Warehouse, "_write", write_or_crash)


@pytest.fixture
def stop_before_writing(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that injects one crash just before a write to ``table``, after allowing ``skip`` writes to it."""
    return partial(_crash_at_write, monkeypatch, False)


@pytest.fixture
def stop_after_writing(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Like ``stop_before_writing``, but the write completes before the crash."""
    return partial(_crash_at_write, monkeypatch, True)
