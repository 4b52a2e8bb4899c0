from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from changelake.session import build_session
from changelake.sinks.lake import Lake
from tests.awkward import write_edge_case_dataset
from tests.support import LARGE_DATA_SETTINGS, Dataset, spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root: Path) -> Dataset:
    """One year of shop data with a few dozen customers."""
    return Dataset(data_root / "sf0.001")


@pytest.fixture(scope="session")
def shop(data_root: Path) -> Dataset:
    """One year of shop data with several hundred customers."""
    return Dataset(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root: Path) -> Dataset:
    """Shop data with enough customers and orders to evaluate model quality."""
    return Dataset(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """The edge-case dataset, configured with large-data settings and a session time zone far from UTC."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(folder)
    return Dataset(
        folder, {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    folder = tmp_path_factory.mktemp("empty")
    write_edge_case_dataset(folder, messages=0)
    return Dataset(folder)


@pytest.fixture(params=["shop", "awkward"])
def dataset(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[Dataset]:
    """Parametrize a test over the shop and edge-case datasets, applying each one's Spark settings."""
    selected_dataset = request.getfixturevalue(request.param)
    with spark_settings(spark, selected_dataset.settings):
        yield selected_dataset
