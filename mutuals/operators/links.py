"""Transformations of a link table, where each row means ``user_id`` lists ``friend_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, least

LINK_KEYS = ["user_id", "friend_id"]
PAIR_KEYS = ["user_id", "candidate_id"]


def links_of(adjacency: DataFrame) -> DataFrame:
    """Explode the ``friends`` array into one ``friend_id`` per row, keeping duplicates."""
    friend_id = explode(col("friends").cast("array<bigint>"))
    return adjacency.withColumn("friend_id", friend_id).drop("friends")


def filter_valid_links(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Cast ids to BIGINT and drop self-links and links with a null id. Duplicates are kept."""
    typed_links = links.selectExpr(
        *scope, "CAST(user_id AS BIGINT)", "CAST(friend_id AS BIGINT)"
    )
    return typed_links.where("user_id <> friend_id")


def as_pairs(links: DataFrame) -> DataFrame:
    """Select links as ``user_id`` and ``candidate_id`` so they can be joined to candidate pairs."""
    return links.selectExpr("user_id", "friend_id AS candidate_id")


def ties(links: DataFrame) -> DataFrame:
    """Return one row per undirected edge (``low_id``, ``high_id``), with a flag per direction."""
    return (
        filter_valid_links(links)
        .groupBy(
            least(*LINK_KEYS).alias("low_id"), greatest(*LINK_KEYS).alias("high_id")
        )
        .agg(
            expr("bool_or(user_id < friend_id) AS low_lists_high"),
            expr("bool_or(user_id > friend_id) AS high_lists_low"),
        )
    )


def two_way_ties(links: DataFrame) -> DataFrame:
    """Return the pairs of users who list each other."""
    return (
        ties(links)
        .where("low_lists_high AND high_lists_low")
        .select("low_id", "high_id")
    )


def to_bidirectional_links(
    pairs: DataFrame, id_cols: Sequence[str] = ("low_id", "high_id")
) -> DataFrame:
    """Expand each pair into two links, one in each direction."""
    src, dst = id_cols
    directions = f"inline(array(struct({src} a, {dst} b), struct({dst} a, {src} b)))"
    return pairs.selectExpr(f"{directions} AS (user_id, friend_id)")
