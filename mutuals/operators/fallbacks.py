"""Fallback suggestions for users with few or no friend-of-friend candidates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from mutuals.operators.best import find_top_candidates
from mutuals.operators.candidates import count_candidates, find_candidates
from mutuals.operators.links import PAIR_KEYS, ties
from mutuals.operators.lists import FriendLists, friend_lists
from mutuals.operators.mutual_friends import count_mutual_friends
from mutuals.operators.ordered import top_n_per_group
from mutuals.operators.pools import select_pool_candidates
from mutuals.sources.scratch import materialize


def recommend_follow_backs(links: DataFrame, n: int | None) -> DataFrame:
    """Rank the followers that each user does not follow back by mutual friend count."""
    unreciprocated = (
        ties(links)
        .where("low_lists_high <> high_lists_low")
        .selectExpr(
            "IF(low_lists_high, high_id, low_id) AS user_id",
            "IF(low_lists_high, low_id, high_id) AS candidate_id",
        )
    )
    mutual_counts = count_mutual_friends(unreciprocated, friend_lists(links))
    return top_n_per_group(
        mutual_counts, ["user_id"], [desc("mutual_count"), "candidate_id"], n
    )


def cold_start(links: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Suggest the most followed people in their city to users with a profile but no candidates.

    Users with a null city fall back to the whole network.
    """
    lists = friend_lists(links)
    cities = profiles.select("user_id", "city")
    cold_start_users = cities.join(
        count_candidates(lists, enough=1), "user_id", "left_anti"
    ).selectExpr("user_id", "city IS NULL AS anywhere", "coalesce(city, 0L) AS city")
    pool_flags_sql = "IF(city IS NULL, array(true), array(true, false))"
    pool_candidates = (
        lists.follower_counts()
        .join(cities, "user_id", "left")
        .withColumn("anywhere", explode(expr(pool_flags_sql)))
        .selectExpr(
            "anywhere",
            "IF(anywhere, 0L, city) AS city",
            "user_id AS candidate_id",
            "follower_count",
        )
    )
    pool_keys = ["anywhere", "city"]
    pool_pairs = select_pool_candidates(
        cold_start_users, pool_candidates, pool_keys, "follower_count", lists.pairs(), n
    )
    order = [desc("follower_count"), "candidate_id"]
    return top_n_per_group(
        pool_pairs.select(*PAIR_KEYS, "follower_count"), ["user_id"], order, n
    )


def backfill_three_hop(links: DataFrame, n: int) -> DataFrame:
    """Backfill suggestions with three-hop candidates for users with fewer than ``n`` candidates.

    ``path_count`` is the number of shortest paths. Every such path of length three passes through a
    two-hop candidate, so the third hop expands fewer than ``n`` nodes per user.
    """
    lists = friend_lists(links)
    backfill_users = materialize(
        count_candidates(lists, n).where(f"candidate_count < {n}"), "short-lists"
    )
    first_hop = lists.join(backfill_users, "left_semi").materialized()
    second_hop = materialize(
        find_candidates(first_hop, lists)
        .pairs()
        .selectExpr(*PAIR_KEYS, "mutual_count AS path_count"),
        "second-hop",
    )
    third_hop = find_top_candidates(
        FriendLists.pack(second_hop.withColumnRenamed("candidate_id", "friend_id")),
        n,
        lists,
        excluded=[first_hop],
        sums={"path_count": col("path_count")},
        by="path_count",
    )
    candidates = second_hop.selectExpr(*PAIR_KEYS, "2 AS hops", "path_count").union(
        third_hop.selectExpr(*PAIR_KEYS, "3 AS hops", "path_count")
    )
    return top_n_per_group(
        candidates, ["user_id"], ["hops", desc("path_count"), "candidate_id"], n
    )
