"""Shared fixtures for the Spark session and the edge-case tables."""

from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from rowtide.operators.skew import MIN_BLOCK_ROWS_SETTING
from rowtide.session import build_session
from tests import odd_tables
from tests.compare import data_dir

SETTINGS = {
    # Use a time zone with DST to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Tiny blocks let a few dozen rows exercise the same code paths as a group with billions.
    MIN_BLOCK_ROWS_SETTING: "8",
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "3g",
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
}

# Every Hypothesis example runs Spark jobs, so limit the example count and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    checkpoint_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    # Use four cores and retry a failed task once.
    session = build_session("tests", "local[4,2]", SETTINGS | checkpoint_settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(params=["ordinary", "odd"])
def tables_dir(request: pytest.FixtureRequest, odd_dir: str) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.01")
