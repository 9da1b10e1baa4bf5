"""Shared fixtures for the Spark session, archives and warehouses."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from dealhouse.session import build_session, settings
from dealhouse.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables, write_archive
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A local session in a time zone with daylight saving, to catch code that assumes UTC."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sample archives."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """A realistic archive."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An edge-case archive with nulls, duplicates, hot keys and malformed text."""
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An archive with object metadata but no records."""
    describes = generate_edge_case_tables()["object_describes"]
    return write_archive(tmp_path_factory.mktemp("empty"), object_describes=describes)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse."""
    return Warehouse.sandbox(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths used for large data."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by dropping all shuffle output twice a second, up to 20 times."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(20):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
