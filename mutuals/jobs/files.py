"""Text file import and export jobs. Each writes its outputs to subfolders of one path.

A rerun, including after an interruption, replaces every output. Readers continue to see the
previous version until it finishes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_set,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
)

from mutuals.functions.lines import format_line
from mutuals.operators.links import links_of, filter_valid_links
from mutuals.operators.lists import friend_lists
from mutuals.operators.ordered import Ordered
from mutuals.operators.recommend import recommend
from mutuals.operators.scoring import score_pairs
from mutuals.operators.validation import check_lines
from mutuals.reading import Reading
from mutuals.sources import text
from mutuals.sources.dataset import ATTRIBUTES
from mutuals.sources.stored import StoredTable, publish

REJECTED_FRIEND_LINES = "rejected_friend_lines"
REJECTED_PROFILE_LINES = "rejected_profile_lines"


def _read_friends(
    spark: SparkSession, path: str, output_path: str, strict: bool
) -> DataFrame:
    rejects_path = None if strict else f"{output_path}/{REJECTED_FRIEND_LINES}"
    return text.read_friend_file(spark, path, rejects_path)


def _profiles(
    spark: SparkSession, path: str, output_path: str, strict: bool
) -> DataFrame:
    rejects_path = None if strict else f"{output_path}/{REJECTED_PROFILE_LINES}"
    return text.read_profile_file(spark, path, rejects_path)


def recommend_from_files(
    spark: SparkSession,
    friends_path: str,
    output_path: str,
    *,
    profiles_path: str | None = None,
    score: bool = False,
    n: int | None = 1,
    reading: Reading | str = Reading.DOCUMENTED,
    strict: bool = False,
) -> StoredTable:
    """Read a friend file, select each user's top friends of friends and write the result lines.

    Args:
        profiles_path: The profile file. Pairs are scored only if ``score`` is also set; scoring
            runs after the top-n selection and never changes who is suggested.
        n: Suggestions per user, or None for all.
        strict: Raise ``MalformedLineError`` instead of writing malformed lines to a reject folder.

    Returns:
        The text table ``<output_path>/results``.
    """
    adjacency = _read_friends(spark, friends_path, output_path, strict)
    should_score = score and profiles_path is not None
    profiles = (
        _profiles(spark, profiles_path, output_path, strict) if should_score else None
    )
    pairs = recommend(links_of(adjacency), n, reading)
    if should_score:
        pairs = score_pairs(pairs, profiles, reading)
    results = text.text_table(spark, f"{output_path}/results")
    results.replace(text.format_results(pairs))
    return results


def load_friend_file(
    spark: SparkSession, path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Load a friend file into the typed table ``friend_lists``, one row per line, and return it."""
    lists = _read_friends(spark, path, output_path, strict).withColumn(
        "friend_count", size("friends")
    )
    return publish(lists, f"{output_path}/friend_lists")


def load_profile_file(
    spark: SparkSession, path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Load a profile file into the typed table ``profiles``, one row per line, and return it."""
    return publish(
        _profiles(spark, path, output_path, strict), f"{output_path}/profiles"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``line_no`` and ``line_text``, concatenating a folder's files in name order."""
    lines = text.read_lines(spark, path).selectExpr(
        "line_text",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place_in_block",
    )
    ordered_lines = Ordered.in_slices(
        lines, [], ["file_path", "file_block_start", "place_in_block"]
    )
    return (
        ordered_lines.running_sum(line_no=lit(1))
        .result()
        .select("line_no", "line_text")
    )


def validate_files(
    friend_lines: DataFrame, profile_lines: DataFrame, output_path: str
) -> DataFrame:
    """Validate the numbered lines of both files, then write and return the ``findings`` table."""
    return publish(check_lines(friend_lines, profile_lines), f"{output_path}/findings")


class ExportedFiles(NamedTuple):
    """The two text tables written by an export."""

    friends: StoredTable
    profiles: StoredTable


def export_files(
    links: DataFrame,
    profiles: DataFrame,
    output_path: str,
    split_long_lists: bool = False,
) -> ExportedFiles:
    """Export the link and profile tables as the two files that ``recommend_from_files`` reads.

    A profile line cannot represent nulls, so such profiles go to the ``incomplete_profiles`` table.
    Each line is a single value that must fit in one task. ``split_long_lists`` lifts that limit by
    splitting very large friend lists across several lines, which this package's readers merge back.
    """
    spark = links.sparkSession
    if split_long_lists:
        lists = friend_lists(links).blocks
    else:
        friends = sort_array(collect_set("friend_id")).alias("friends")
        lists = filter_valid_links(links).groupBy("user_id").agg(friends)
    is_incomplete = greatest(*map(isnull, ATTRIBUTES))
    complete_profiles = profiles.where(~is_incomplete).select(
        "user_id", array(*ATTRIBUTES)
    )

    tables = ExportedFiles(
        friends=text.text_table(spark, f"{output_path}/friends"),
        profiles=text.text_table(spark, f"{output_path}/profiles"),
    )
    for table, df in zip(tables, (lists, complete_profiles)):
        table.replace(df.select(format_line(df[0], df[1]).alias("line_text")))
    publish(profiles.where(is_incomplete), f"{output_path}/incomplete_profiles")
    return tables
