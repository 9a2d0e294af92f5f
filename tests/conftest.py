import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from adprism.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, session_settings, write_raw_tables

# Disable Hypothesis timing checks: property tests compete with Spark for resources, so timings are unreliable.
settings.register_profile(
    "beside spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside spark")

SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.python.unix.domain.socket.enabled": "true",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[4]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset with a few thousand rows per table."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a small dataset with hot keys, ties, nulls and malformed values in every table, and return its path."""
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
