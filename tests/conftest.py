import os
import uuid

import pytest

from filmstrata import Lake, build_session
from filmstrata.session import changed_settings
from tests.snapshots import write_edge_case_snapshot, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def new_lake(spark, tmp_path):
    """Return a factory that creates empty lakes, each with its own database."""

    def create_lake():
        name = f"lake_{uuid.uuid4().hex}"
        lake = Lake(spark, str(tmp_path / name), name)
        lake.create_database()
        return lake

    return create_lake


@pytest.fixture
def lake(new_lake):
    return new_lake()


@pytest.fixture
def setting(spark):
    """Return a context manager factory that temporarily overrides a Spark session setting."""
    return lambda name, value: changed_settings(spark, {name: value})


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins to exercise the shuffle join path used for large tables."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once with broadcast joins enabled and once with them disabled."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
