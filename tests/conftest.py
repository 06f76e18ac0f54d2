"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leadline import Database
from leadline.operators.tuning import MIN_SLICE_ROWS
from leadline.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_tracker


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a non-UTC session that retries failed tasks and splits even small histories into slices."""
    conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        MIN_SLICE_ROWS.key: "40",
    }
    session = build_session("leadline-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session._jvm.java.lang.System.setProperty("derby.stream.error.file", str(derby_log))
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for Spark config options, and restore their original values after the test."""
    original_conf: dict[str, str | None] = {}

    def set_option(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a dataset of 7,000 realistic issues and their history."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case dataset with nulls, ties, duplicates, cycles and one hot key."""
    return write_tracker(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return write_tracker(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database() -> Database:
    """Return a new in-memory Derby database embedded in Spark's JVM."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
