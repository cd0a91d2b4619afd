"""Test spies for inspecting a job's intermediate tables."""

import threading
from contextlib import contextmanager
from unittest import mock

from mutuals.sources import scratch


@contextmanager
def tables_written(name, measure):
    """Yield a list that collects ``measure(rows, written)`` for each write of scratch table ``name``.

    Writes from concurrent queries on background threads are ignored.
    """
    measurements, original_write = [], scratch._write

    def write_and_record(rows, folder, metrics):
        written, metric_values = original_write(rows, folder, metrics)
        is_target_table = folder.rsplit("/", 1)[1].rsplit("-", 1)[0] == name
        if is_target_table and threading.current_thread() is threading.main_thread():
            measurements.append(measure(rows, written))
        return written, metric_values

    with mock.patch.object(scratch, "_write", write_and_record):
        yield measurements


def row_count(rows, written):
    return written.count()


def user_count(rows, written):
    return written.select("user_id").distinct().count()


def plan(rows, written):
    return rows._jdf.queryExecution().executedPlan().toString()
