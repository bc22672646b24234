"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partialmethod

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from docketry.session import build_session
from docketry.sources.landing import LandingZone
from docketry.warehouse import Warehouse
from tests.odd_tables import write_empty_tables, write_edge_case_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Build a session that retries failed tasks and splits even small inputs across partitions."""
    folder = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(
    monkeypatch: pytest.MonkeyPatch, configure: Callable[[str, str], None]
) -> None:
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr("docketry.operators.lookup.BROADCAST_BYTES", 0)
    monkeypatch.setattr("docketry.operators.skew.HOT_ROWS", 40)
    monkeypatch.setattr("docketry.plans.merging.SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(
        LandingZone, "land", partialmethod(LandingZone.land, block_lines=25)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(request: pytest.FixtureRequest) -> str:
    """Return the dataset folder for an indirect parameter: small, medium, large, odd or empty."""
    return request.getfixturevalue(f"{request.param}_tables")
