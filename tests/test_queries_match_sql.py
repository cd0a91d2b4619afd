"""Tests that every query with reference SQL matches the result of that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from mutuals.plans.catalog import all_queries
from tests.support.frames import assert_same_table, run_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


REFERENCE_SQL = {
    name: get_reference_sql(query) for name, query in all_queries().items()
}


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
@pytest.mark.parametrize("query", [name for name, sql in REFERENCE_SQL.items() if sql])
def test_query_matches_reference_sql(result, data_dirs, query, dataset):
    expected = run_sql(data_dirs[dataset], REFERENCE_SQL[query])
    assert expected.num_rows > 0 or dataset == "empty"
    assert_same_table(result, expected)
