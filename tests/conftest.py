"""Shared fixtures for the Spark session and test instances."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfscan import Instance, build_session
from shelfscan.operators import sizes
from tests.instances import generate_edge_case_tables, write_instance


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    # Retry failed tasks, as a cluster would.
    return build_session("local[*, 2]", settings)


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder: Path) -> str:
    """Return the path to an instance with realistic sample data."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small instance with many edge cases."""
    return write_instance(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to an instance whose tables are all empty."""
    return write_instance(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def instance_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Instance]:
    """Return a factory that builds an instance from lists of row dicts, keyed by table name."""
    return lambda **tables: Instance.open(
        spark, write_instance(tmp_path_factory.mktemp("instance"), **tables)
    )


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizes, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(sizes, "GROUP_ROWS", 1)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(original_settings)
