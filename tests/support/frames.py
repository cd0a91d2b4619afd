"""Helpers for building small test DataFrames and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mutuals.sources.dataset import SCHEMAS, table_path

START = datetime(2025, 4, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}


class DataDirs(dict):
    """Dataset paths by name. Looking up a generated dataset skips the test if TEST_DATA_DIR is unset."""

    GENERATED = {"small": "sf0.001", "medium": "sf0.01"}

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return os.path.join(os.environ["TEST_DATA_DIR"], self.GENERATED[name])


def at(**offset):
    return START + timedelta(**offset)


def arrow_table(schema, rows):
    """Build an Arrow table. ``schema`` is a dataset table name or a DDL column list."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(columns)
        }
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def links_frame(spark, friends_by_user):
    """Build a friendships DataFrame from a mapping of each user to their friends."""
    return frame(
        spark,
        "friendships",
        [(u, f) for u, friends in friends_by_user.items() for f in friends],
    )


def write_dataset(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), table_path(data_dir, name))
    return str(data_dir)


def checks_query(query, *datasets):
    """Parametrize a test to check a predefined query's result on each dataset."""
    return pytest.mark.parametrize(
        "query, dataset", [(query, dataset) for dataset in datasets]
    )


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_sorted_tuples(table):
    """Return an Arrow table's rows as sorted tuples, nulls first."""
    return in_order(zip(*(_values(column) for column in table.columns)))


def _values(column):
    if pa.types.is_timestamp(column.type):
        column = column.cast(_ARROW_TYPES["TIMESTAMP"])
    return column.to_pylist()


def read_stored_rows(data_dir, name):
    return to_sorted_tuples(pq.read_table(table_path(data_dir, name)))


def rows_of(result):
    return to_sorted_tuples(result.toArrow())


def run_sql(data_dir, sql, tables=tuple(SCHEMAS)):
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def _normalize_value(name, value):
    if isinstance(value, list):
        return tuple(value)
    # Ratios may differ between engines due to floating-point rounding; scores must match exactly.
    if isinstance(value, float) and "probability" not in name:
        return round(value, 10)
    return value


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(
            tuple(map(_normalize_value, table.column_names, row))
            for row in to_sorted_tuples(table)
        )
        for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
