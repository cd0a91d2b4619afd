"""Split jobs whose intermediate data far exceeds the graph size into passes to limit disk usage.

The number of passes only affects peak disk usage, never the result.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from mutuals.sources.scratch import materialize_and_clean_up

LINKS_PER_PASS_SETTING = "spark.mutuals.linksPerPass"
DEFAULT_LINKS_PER_PASS = 3_000_000

# Each pass scans the whole graph, so beyond this limit passes get larger instead of more numerous.
_MAX_PASSES = 16


def pass_count(spark: SparkSession, link_count: int) -> int:
    """Return the number of passes for a graph with ``link_count`` links."""
    links_per_pass = int(
        spark.conf.get(LINKS_PER_PASS_SETTING, str(DEFAULT_LINKS_PER_PASS))
    )
    return min(link_count // links_per_pass + 1, _MAX_PASSES)


def build_pass_filters(spark: SparkSession, link_count: int) -> list[Column]:
    """Build one filter per pass, such that every ``user_id`` matches exactly one."""
    num_passes = pass_count(spark, link_count)
    # Salt the hash so that a pass's users do not land in only a subset of slices and partitions.
    bucket = pmod(xxhash64(lit("pass"), "user_id"), num_passes)
    return [bucket == pass_index for pass_index in range(num_passes)]


def compute_in_passes(
    spark: SparkSession,
    link_count: int,
    name: str,
    compute: Callable[[Column], DataFrame],
) -> DataFrame:
    """Union the results of ``compute`` for each pass, cleaning up intermediate data after each."""
    predicates = build_pass_filters(spark, link_count)
    return reduce(
        DataFrame.union,
        (
            materialize_and_clean_up(spark, name, partial(compute, predicate))
            for predicate in predicates
        ),
    )
