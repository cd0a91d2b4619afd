"""Tests that the predefined queries match their reference SQL and handle empty tables."""

import pytest

import corpus_pipeline
from mutuals.llm import queries, queries_sql
from mutuals.llm.tables import SCHEMAS
from tests.support.frames import assert_same_table, run_sql

QUERIES_WITH_SQL = [
    getattr(queries, name.lower()) for name in vars(queries_sql) if name.isupper()
]
QUERIES_WITHOUT_SQL = [
    queries.quality_scores,
    queries.balanced_shards,
    queries.piece_ids,
    queries.redacted_secrets,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("corpus", ["small", "awkward"])
@pytest.mark.parametrize("job", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(job, corpus, outcome, corpus_dirs):
    statement = getattr(queries_sql, job.__name__.upper())
    assert len(outcome)
    assert_same_table(outcome, run_sql(corpus_dirs[corpus], statement, SCHEMAS))


@pytest.mark.parametrize("corpus", ["empty"])
@pytest.mark.parametrize("job", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(outcome):
    assert len(outcome) == 0
