"""Shared Spark session and test data fixtures."""

import pytest

from reelfit.session import (
    BROADCAST_BYTES_KEY,
    SLICE_ROWS_KEY,
    create_local_session,
    temporary_settings,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import get_sample_data_dir, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive", action="store_true", help="also run the exhaustive tests"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--exhaustive", default=False):
        deselected = [item for item in items if item.get_closest_marker("exhaustive")]
        config.hook.pytest_deselected(items=deselected)
        items[:] = [item for item in items if item not in deselected]


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Use a time zone far from UTC so that tests catch results that depend on it.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Fail on joins without a condition instead of producing a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = create_local_session(8, "4g", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths by disabling broadcasts and lowering the hot-key threshold."""
    settings = {
        BROADCAST_BYTES_KEY: "0",
        SLICE_ROWS_KEY: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def no_history_dir(tmp_path_factory):
    unrated = [(1, 1, None, 0)]
    return write_tables(
        tmp_path_factory.mktemp("no_history"),
        **make_edge_case_tables() | {"ratings": unrated}
    )


@pytest.fixture(scope="session")
def constant_dir(tmp_path_factory):
    tables = make_edge_case_tables()
    for name in ("ratings", "test_ratings", "validation_ratings"):
        tables[name] = [
            (user, item, 3.0, ts) for user, item, _, ts in tables[name][:300]
        ]
    return write_tables(tmp_path_factory.mktemp("constant"), **tables)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_data_dir("sf0.1")
