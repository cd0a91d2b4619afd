"""Erasure of closed accounts from the link, profile and suggestion tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from mutuals.operators.links import LINK_KEYS, PAIR_KEYS, filter_valid_links
from mutuals.operators.lists import friend_lists
from mutuals.operators.recommend import recommend_for
from mutuals.operators.skew import find_hot_keys, lookup_join, skew_join
from mutuals.sources.scratch import materialize
from mutuals.sources.stored import StoredTable, publish
from mutuals.sources.text import text_table


class ErasedTables(NamedTuple):
    """The three output tables, and the superseded folders that may still contain closed accounts."""

    links: DataFrame
    profiles: DataFrame
    suggestions: DataFrame
    folders_to_expire: list[str]


def erase_accounts(
    closed_accounts: DataFrame,
    links: DataFrame,
    profiles: DataFrame,
    suggestions: DataFrame,
    output_path: str,
    n: int,
) -> ErasedTables:
    """Write the three tables without ``closed_accounts``, and recompute the affected suggestions.

    ``suggestions`` is the stored top ``n`` for ``links``. Only users with a closed account as a
    friend or suggestion are recomputed; ``is_refill`` flags the newly added pairs.

    No stored data is deleted. If earlier erasures wrote to the same path, this one is complete only
    once its ``folders_to_expire`` are deleted. That list is also stored as text under the same name.
    """
    closed_accounts = materialize(
        closed_accounts.select("user_id").distinct(), "closed-accounts"
    )
    flagged_links = _get_open_account_links(filter_valid_links(links), closed_accounts)
    open_links = flagged_links.where("friend_id_closed IS NULL").select(*LINK_KEYS)
    open_profiles = profiles.join(closed_accounts, "user_id", "left_anti")
    published_links = publish(open_links, f"{output_path}/links")
    published_profiles = publish(open_profiles, f"{output_path}/profiles")

    with_closed_friend = flagged_links.where("friend_id_closed").select("user_id")
    closed_candidates = closed_accounts.toDF("candidate_id")
    with_closed_candidate = lookup_join(
        suggestions, closed_candidates, ["candidate_id"], "left_semi"
    )
    affected_ids = with_closed_friend.union(with_closed_candidate.select("user_id"))
    affected_users = materialize(affected_ids.distinct(), "affected")
    recomputed = (
        recommend_for(affected_users, friend_lists(published_links), n)
        .join(
            suggestions.select(*PAIR_KEYS, lit(False).alias("is_refill")),
            PAIR_KEYS,
            "left",
        )
        .fillna(True, ["is_refill"])
    )
    unchanged = suggestions.join(
        affected_users.union(closed_accounts), "user_id", "left_anti"
    )
    merged = recomputed.unionByName(unchanged.withColumn("is_refill", lit(False)))
    published_suggestions = publish(merged, f"{output_path}/suggestions")
    stale_folders = _record_stale_folders(links.sparkSession, output_path)
    return ErasedTables(
        published_links, published_profiles, published_suggestions, stale_folders
    )


def _record_stale_folders(spark: SparkSession, output_path: str) -> list[str]:
    paths = (f"{output_path}/{name}" for name in ("links", "profiles", "suggestions"))
    stale = [
        folder
        for path in paths
        for folder in StoredTable(spark, path, "").superseded_folders()
    ]
    line_col = explode(lit(stale).cast("array<string>")).alias("line_text")
    text_table(spark, f"{output_path}/folders_to_expire").replace(
        spark.range(1).select(line_col)
    )
    return stale


def _get_open_account_links(links: DataFrame, closed_accounts: DataFrame) -> DataFrame:
    """Return the distinct links from open accounts, with ``friend_id_closed`` true or null."""
    edges = links.distinct()
    for endpoint, hot_keys in zip(
        LINK_KEYS, find_hot_keys(links, *([endpoint] for endpoint in LINK_KEYS))
    ):
        closed_flags = closed_accounts.selectExpr(
            f"user_id AS {endpoint}", f"true AS {endpoint}_closed"
        )
        edges = skew_join(edges, closed_flags, [endpoint], "left", left_hot=hot_keys)
    return materialize(edges.where("user_id_closed IS NULL"), "flagged-links")
