"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tallygate.session import build_session, using_settings
from tests.support.awkward import generate_edge_case_tables
from tests.support.data import HOT_KEY_SETTINGS, Dataset


@pytest.fixture(scope="session")
def spark():
    """A session with cross joins disabled and a time zone far from UTC, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.memory": "6g",
            # The optimising JIT compiler is not worth its overhead on tables this small.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """The supplied sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small synthetic tables full of edge cases: nulls, ties, duplicates, collisions and corrupt data."""
    return Dataset.write(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Empty input tables."""
    return Dataset.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data(request, spark):
    """Each dataset in turn. The edge-case dataset uses tiny group size limits to exercise the hot-key paths."""
    with using_settings(spark, HOT_KEY_SETTINGS if request.param == "awkward" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path):
    """An output directory with a space in its name."""
    return str(tmp_path / "job output")
