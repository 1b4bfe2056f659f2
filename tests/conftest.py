import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clickflow.operators.hot_keys import CHUNK_ROWS_SETTING
from clickflow.operators.sizing import BROADCAST_BYTES_SETTING
from clickflow.session import build_session
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of plans once each, so the JVM's optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a factory for Spark sessions that force hot-key handling and disable broadcasts, even on tiny inputs."""

    def create_session():
        session = spark.newSession()
        session.conf.set(CHUNK_ROWS_SETTING, "2")
        session.conf.set(BROADCAST_BYTES_SETTING, "0")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return session

    return create_session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables():
    return odd_rows.tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def running_cases():
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, running_cases):
    """Run a check concurrently for all selected cases of a parametrized test, and return the current case's result.

    On tiny inputs, single-threaded query planning dominates the runtime, so this is several times faster.
    """
    pool, futures = running_cases

    def run_check(check):
        if request.node.nodeid not in futures:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            futures.update(
                {
                    case.nodeid: pool.submit(check, **case.callspec.params)
                    for case in cases
                }
            )
        return futures[request.node.nodeid].result()

    return run_check
