import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from payment_insights.operators.slices import MIN_SLICE_SETTING
from payment_insights.session import build_session
from tests.support.awkward import populate_edge_cases
from tests.support.business import Business


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes code that applies the session time zone to a timestamp_ntz.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session that treats any key with a few rows as a hot key."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_SETTING, "3")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    business = populate_edge_cases(
        Business(spark, tmp_path_factory.mktemp("awkward")), seed=1
    )
    business.write()
    return business


@pytest.fixture(scope="session")
def awkward_dir(awkward):
    return str(awkward.folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return Business(spark, tmp_path_factory.mktemp("empty")).write()


@pytest.fixture
def business(spark, tmp_path):
    return Business(spark, tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def _started_cases():
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _started_cases):
    """Run `run_case(name)` concurrently for all cases of a test and return this case's result.

    Small Spark jobs spend most of their time in planning, so running them together is much faster.
    """
    pool, futures = _started_cases

    def run(run_case):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(run_case, case.callspec.params["name"])
        return futures[request.node].result()

    return run
