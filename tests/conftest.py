import os

import pytest

from liftledger.plans.scratch import scratch_scope
from liftledger.session import build_session
from tests.odd_logs import generate_edge_case_datasets
from tests.support import write_datasets


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose timestamp logic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("liftledger tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate lookup tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_data_folder(scale_factor):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_folder():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "output")
