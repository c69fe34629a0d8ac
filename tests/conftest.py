import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lanewright import Store, Tables
from lanewright.catalog import discover_queries
from lanewright.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import rep, write_tables
from tests.helpers import QueryResult, sort_rows

# Tuned for thousands of tiny Spark jobs; the JVM defaults target long-running ones.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms3g"
)


def pytest_collection_modifyitems(items):
    """Run tests that use ``result`` last, giving their background queries time to finish."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark():
    """Provide a shared session, set to a non-UTC time zone to check that no result depends on it."""
    # collect() converts timestamps to the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "lanewright tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def folders(data_root, awkward_dir, tmp_path_factory) -> dict[str, str]:
    """Map each dataset name accepted by the ``data`` parameter to its directory."""
    return {
        "sample": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "bare": write_tables(
            tmp_path_factory.mktemp("bare"), reps=[rep("ann", in_office=None)]
        ),
    }


@pytest.fixture
def data_dir(folders, data) -> str:
    return folders[data]


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, spark, folders):
    """Run the queries of all selected tests concurrently, as one query leaves most cores idle.

    They use a separate session so that other tests can change the configuration while they run.
    """
    session = spark.newSession()
    queries = discover_queries()

    def run_query(name, data):
        df = queries[name](session, folders[data])
        return df.columns, df.collect()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, name, data) -> QueryResult:
    """Return the result of the catalog query ``name`` on the dataset ``data``."""
    columns, rows = running_queries[name, data].result()
    return QueryResult(columns, sort_rows(rows))


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of rows. Omitted tables are empty."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture
def store_of(tables_of, tmp_path_factory):
    """Return a factory like ``tables_of`` that wraps the tables in a fresh ``Store``."""
    return lambda **rows: Store(
        tables_of(**rows), str(tmp_path_factory.mktemp("store"))
    )


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
