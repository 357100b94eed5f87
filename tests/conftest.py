import os
from contextlib import contextmanager

import pytest

from tallydock.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import LARGE_INPUT_CONF, write_staging_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session whose time zone has DST and a fractional-hour offset, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def with_settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def as_if_large(with_settings):
    with with_settings(LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def sample():
    """Return the path to two years of realistic feed data (about 50,000 lines)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_staging_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_staging_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(spark, tmp_path):
    """Return a per-test path for staging tables."""
    return str(tmp_path / "staging")


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")
