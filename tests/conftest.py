"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings

from tests import samples
from tests.comparing import large_data_paths
from wattledger.operators.accounts import AccountBook
from wattledger.session import build_session

# Each example runs a Spark job over a whole list of generated values, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4, 2]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01.",
            pytrace=False,
        )
    return os.path.join(base_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def book(spark) -> AccountBook:
    chart_df = samples.make_input_df(spark, "chart_accounts", samples.CHART)
    return AccountBook.from_chart(
        chart_df, samples.make_input_df(spark, "label_aliases", samples.ALIASES)
    )


@pytest.fixture
def as_if_large() -> Iterator[None]:
    with large_data_paths():
        yield
