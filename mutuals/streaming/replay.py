"""Replay stored feeds through a streaming job for backfills and testing."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from mutuals.sources import folders
from mutuals.sources.scratch import new_scratch_path
from mutuals.sources.text import write_lines
from mutuals.streaming.batches import read_feed_stream, read_line_stream

DEFAULT_LOAD_COUNT = 3

StartQueries = Callable[..., Sequence[StreamingQuery]]


def build_load_filters(
    feeds: Sequence[DataFrame], order_col: str, loads: int = DEFAULT_LOAD_COUNT
) -> list[Column]:
    """Build filters that split the feeds by ``order_col`` into consecutive loads of similar size."""
    sort_key = col(order_col).cast("double")
    sort_values = reduce(
        DataFrame.union, (feed.select(sort_key.alias("at")) for feed in feeds)
    )
    quantiles = sort_values.approxQuantile(
        "at", [i / loads for i in range(1, loads)], 0.01
    )
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        (sort_key > low) & (sort_key <= high) for low, high in zip(bounds, bounds[1:])
    ]


def replay_feeds(
    start_job: StartQueries,
    order_col: str,
    loads: int = DEFAULT_LOAD_COUNT,
    **feeds: DataFrame
) -> None:
    """Replay the feeds in loads ordered by ``order_col``, passing ``start_job`` one stream per feed.

    The job stops after processing each load and restarts from its checkpoint for the next.
    """
    input_folders = {name: _create_input_folder(feed) for name, feed in feeds.items()}
    streams = [
        read_feed_stream(feed.sparkSession, input_folders[name], name)
        for name, feed in feeds.items()
    ]
    for load_filter in build_load_filters(list(feeds.values()), order_col, loads):
        for name, feed in feeds.items():
            feed.where(load_filter).write.mode("append").parquet(input_folders[name])
        await_queries(start_job(*streams))


def replay_lines(
    start_job: StartQueries, lines: DataFrame, loads: int = DEFAULT_LOAD_COUNT
) -> None:
    """Like ``replay_feeds``, but for numbered lines that arrive as text files."""
    input_folder = _create_input_folder(lines)
    for load_filter in build_load_filters([lines], "line_no", loads):
        write_lines(lines.where(load_filter), input_folder)
        await_queries(start_job(read_line_stream(lines.sparkSession, input_folder)))


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate; if one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _create_input_folder(feed: DataFrame) -> str:
    folder = new_scratch_path(feed.sparkSession, "inbox")
    folders.ensure_folder(feed.sparkSession, folder)
    return folder
