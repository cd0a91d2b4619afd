"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mutuals.plans import (
    calculations,
    files,
    models,
    network,
    recommendations,
    reports,
    scores,
    streams,
    upkeep,
)

_QUERY_MODULES = (
    files,
    calculations,
    recommendations,
    scores,
    upkeep,
    streams,
    reports,
    network,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
