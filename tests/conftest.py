"""Fixtures shared by all tests."""

import pytest

from tallyhouse.session import build_session
from tallyhouse.warehouse.tables import Warehouse
from tests.helpers import FakeClock
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler; thousands of tiny jobs run faster without it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def clock():
    return FakeClock()


@pytest.fixture
def warehouse(spark, tmp_path, clock):
    return Warehouse(spark, str(tmp_path / "warehouse"), clock=clock)
