"""Fault injection helpers that crash a job when only some of its tables have been committed."""

from contextlib import contextmanager
from unittest import mock

from mutuals.sources.stored import StoredTable


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stops_before_writing(table):
    with _patch_commit_failure(table, write_first=False):
        yield


@contextmanager
def stops_after_writing(table):
    with _patch_commit_failure(table, write_first=True):
        yield


def _patch_commit_failure(table, write_first):
    original_commit = StoredTable._commit

    def commit_with_failure(self, *args):
        if self.path != table.path or write_first:
            original_commit(self, *args)
        if self.path == table.path:
            raise Stopped

    return mock.patch.object(StoredTable, "_commit", commit_with_failure)
