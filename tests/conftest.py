import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.catalogue import discover_queries
from spokehouse.operators.joins import BROADCAST_BYTES_CONF, ROWS_PER_SALT_CONF
from spokehouse.session import build_session, session_settings
from tests import awkward_data
from tests.support import collect_rows, write_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def folder_of(data_root, awkward_dir, tmp_path_factory):
    """Return a function that resolves a dataset (provided, edge-case or empty) to its directory."""
    generated_dirs = {
        "awkward": awkward_dir,
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
    return lambda dataset: generated_dirs.get(dataset, f"{data_root}/{dataset}")


@pytest.fixture(params=os.environ.get("TEST_DATASETS", "sf0.01 awkward").split())
def dataset(request):
    return request.param


@pytest.fixture
def data_dir(folder_of, dataset):
    return folder_of(dataset)


@pytest.fixture(scope="module")
def running_queries(request, spark, folder_of):
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle."""

    def run_query(test):
        name = test.callspec.params.get("name", test.originalname.removeprefix("test_"))
        return collect_rows(
            discover_queries()[name](spark, folder_of(test.callspec.params["dataset"]))
        )

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {test.nodeid: pool.submit(run_query, test) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries, dataset):
    """Return the rows of the query given by the ``name`` parameter, defaulting to the query the test is named after."""
    return running_queries[request.node.nodeid].result()


@pytest.fixture
def without_broadcast(spark):
    """Disable broadcast joins and lower the salting threshold to simulate large lookup tables and skewed keys."""
    with session_settings(
        spark,
        {
            BROADCAST_BYTES_CONF: "0",
            ROWS_PER_SALT_CONF: "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
