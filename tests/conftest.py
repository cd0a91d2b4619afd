from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from mutuals.operators.skew import ROWS_PER_SLICE_SETTING
from mutuals.plans.catalog import all_queries
from mutuals.sources.dataset import SCHEMAS
from mutuals.sources.scratch import scratch_block
from tests.support import awkward, boundaries
from tests.support.frames import (
    DataDirs,
    settings,
    read_stored_rows,
    to_sorted_tuples,
    write_dataset,
)

# Lower the hot-key threshold to 12 rows so small datasets exercise the skew-handling paths.
TINY_SLICES_CONF = {ROWS_PER_SLICE_SETTING: 12}
LARGE_SCALE_CONF = {**TINY_SLICES_CONF, "spark.sql.autoBroadcastJoinThreshold": -1}
MAX_CONCURRENT_QUERIES = 3
JVM_OPTIONS = "-Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g"


def pytest_collection_modifyitems(items):
    """Run tests that wait on a background query last, so the others overlap with the queries."""
    items.sort(key=lambda test: "result" in test.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A half-hour UTC offset exposes any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark):
    with settings(spark, TINY_SLICES_CONF):
        yield


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    return DataDirs(
        awkward=write_dataset(
            tmp_path_factory.mktemp("awkward"), awkward.build_tables()
        ),
        boundaries=write_dataset(
            tmp_path_factory.mktemp("boundaries"), boundaries.tables()
        ),
        empty=write_dataset(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
        ),
    )


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark, data_dirs):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, dataset):
        session = spark.newSession()
        with settings(
            session, LARGE_SCALE_CONF if dataset == "awkward" else {}
        ), scratch_block(session):
            return all_queries()[name](session, data_dirs[dataset]).toArrow()

    tests = request.session.items
    cases = (test.callspec.params for test in tests if "result" in test.fixturenames)
    unique_cases = dict.fromkeys((case["query"], case["dataset"]) for case in cases)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query_runs, query, dataset):
    """Return the catalog query result for a test marked with ``checks_query``, as an Arrow table."""
    return query_runs[query, dataset].result()


@pytest.fixture
def rows(result):
    return to_sorted_tuples(result)


@pytest.fixture
def stored(data_dirs, dataset):
    """Return a function that reads a table's rows from the query's input dataset."""
    return lambda name: read_stored_rows(data_dirs[dataset], name)
