import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from retail_marts.config import Zones
from tests.odd_shop import generate_edge_case_tables
from tests.support import write_tables

# The suite runs many short jobs that finish before the optimizing JIT compiler would pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC, with DST, to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_dataset_path(scale_factor: str) -> str:
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_dir) / scale_factor)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_shop", "odd_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def zones(tmp_path) -> Zones:
    return Zones.under(str(tmp_path))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
