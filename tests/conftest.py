import os
from collections.abc import Container
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from cohortwise.queries.catalog import named_queries
from cohortwise.runtime.scratch import CHECKPOINT_SETTING
from cohortwise.runtime.session import build_session
from tests import awkward, jumbled
from tests.builders import write_tables
from tests.comparison import connect_duckdb

# Test inputs are too small to benefit from the optimizing JIT compiler or a concurrent GC.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="subfolder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables_dir(request, data_dir, tmp_path_factory) -> str:
    """Write the base tables with the edge-case and random studies appended."""
    base_dir = data_dir / request.config.getoption("--scale", "sf0.001")
    random_rows = jumbled.tables(seed=1)
    extra_rows = {
        name: rows + random_rows.get(name, [])
        for name, rows in awkward.tables().items()
    }
    return write_tables(
        tmp_path_factory.mktemp("tables"), extra_rows, on_top_of=base_dir
    )


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    """Write tables containing only the edge-case studies."""
    return write_tables(tmp_path_factory.mktemp("small"), awkward.tables())


@pytest.fixture(scope="session")
def sql(tables_dir):
    with connect_duckdb(tables_dir) as conn:
        yield conn


@pytest.fixture(scope="module")
def run_ahead(spark, request):
    """Run the queries for a module's selected tests concurrently, to use all cores."""

    def run_query(name: str, input_dir: str):
        return named_queries()[name](spark.newSession(), input_dir).toArrow()

    def submit_queries(
        input_dir: str, only: Container[str] = named_queries()
    ) -> dict[str, Future]:
        tests = (
            test for test in request.session.items if test.module is request.module
        )
        names = (test.callspec.params["name"] for test in tests)
        return {
            name: pool.submit(run_query, name, input_dir)
            for name in names
            if name in only
        }

    with ThreadPoolExecutor(5) as pool:
        yield submit_queries


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE coalescing so that small shuffles use all partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
