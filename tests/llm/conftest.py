from concurrent.futures import ThreadPoolExecutor

import pytest

from mutuals.sources.scratch import scratch_block
from tests.conftest import LARGE_SCALE_CONF, MAX_CONCURRENT_QUERIES
from tests.llm.support import edge_case_tables, write_corpus
from tests.support.frames import DataDirs, settings, read_stored_rows


def pytest_collection_modifyitems(items):
    """Run tests that wait on a background query last, so the others overlap with the queries."""
    items.sort(key=lambda test: "outcome" in test.fixturenames)


@pytest.fixture(scope="session")
def corpus_dirs(tmp_path_factory):
    return DataDirs(
        awkward=write_corpus(
            tmp_path_factory.mktemp("awkward-corpus"), edge_case_tables()
        ),
        empty=write_corpus(tmp_path_factory.mktemp("empty-corpus"), {}),
    )


@pytest.fixture(scope="session", autouse=True)
def corpus_runs(request, spark, corpus_dirs):
    """Run the selected tests' queries concurrently."""

    def run_query(job, corpus):
        session = spark.newSession()
        with settings(
            session, LARGE_SCALE_CONF if corpus == "awkward" else {}
        ), scratch_block(session):
            return job(session, corpus_dirs[corpus]).toArrow()

    tests = request.session.items
    cases = (test.callspec.params for test in tests if "outcome" in test.fixturenames)
    unique_cases = dict.fromkeys((case["job"], case["corpus"]) for case in cases)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(corpus_runs, job, corpus):
    """Return the query result for a test marked with ``checks_corpus_query``, as an Arrow table."""
    return corpus_runs[job, corpus].result()


@pytest.fixture
def given(corpus_dirs, corpus):
    """Return a function that reads a table's rows from the query's input corpus."""
    return lambda name: read_stored_rows(corpus_dirs[corpus], name)
