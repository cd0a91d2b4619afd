"""Set similarity join to find accounts with near-duplicate friend lists."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from mutuals.operators.lists import FriendLists, friend_lists
from mutuals.operators.ordered import Ordered
from mutuals.operators.skew import find_hot_keys, lookup_join, skew_join
from mutuals.sources.scratch import materialize


def similar_lists(
    links: DataFrame, threshold: float = 0.7, min_friends: int = 10
) -> DataFrame:
    """Find user pairs whose friend lists have a Jaccard ``similarity`` of at least ``threshold``.

    Identical lists are deduplicated before comparison. Prefix filtering (Bayardo, Ma and Srikant,
    2007) joins lists only on their rarest friends, so popular accounts generate no candidate pairs.
    The prefix length is derived from the threshold, so there are no false negatives.
    """
    min_similarity = Fraction(str(threshold))
    adjacency = friend_lists(links).with_friend_counts()
    adjacency = adjacency.transform(
        lambda blocks: blocks.where(col("friend_count") >= min_friends)
    )
    user_list_ids = materialize(_assign_list_ids(adjacency), "list-owners")
    distinct_lists = adjacency.join(
        user_list_ids.where("user_id = list_id").select("user_id")
    ).materialized()

    exact_matches = user_list_ids.where("user_id <> list_id").selectExpr(
        "list_id AS list_a",
        "list_id AS list_b",
        "friend_count AS shared_friends",
        "1D similarity",
    )
    near_matches = _verify_pairs(
        _find_candidate_pairs(distinct_lists, min_similarity),
        distinct_lists,
        min_similarity,
    )
    pairs = materialize(near_matches.union(exact_matches.distinct()), "similar-lists")
    (hot_keys,) = find_hot_keys(user_list_ids, ["list_id"])
    for side in "ab":
        side_users = user_list_ids.selectExpr(
            f"list_id AS list_{side}", f"user_id AS {side}"
        )
        pairs = skew_join(
            pairs, side_users, [f"list_{side}"], left_hot=hot_keys, right_hot=hot_keys
        )
    return pairs.where("list_a <> list_b OR a < b").selectExpr(
        "least(a, b) AS user_a",
        "greatest(a, b) AS user_b",
        "shared_friends",
        "similarity",
    )


def _assign_list_ids(adjacency: FriendLists) -> DataFrame:
    """Assign each friend list a ``list_id``: the lowest user id with the same 128-bit list digest."""
    digest_exprs = (
        expr(f"bit_xor(xxhash64({seed}, friend_id)) AS digest_{seed}")
        for seed in (0, 1)
    )
    digests = materialize(
        adjacency.edges().groupBy("user_id", "friend_count").agg(*digest_exprs),
        "digests",
    )
    join_keys = digests.drop("user_id").columns
    list_ids = digests.groupBy(*join_keys).agg(F.min("user_id").alias("list_id"))
    return lookup_join(digests, list_ids, join_keys).select(
        "user_id", "list_id", "friend_count"
    )


def _get_prefix_entries(adjacency: FriendLists, min_similarity: Fraction) -> DataFrame:
    """Return each list's rarest-first prefix; ``left`` counts the entries from that position on."""
    ordered_factory = Ordered.in_slices if adjacency.long else Ordered
    entries = adjacency.fetch(adjacency.follower_counts())
    return (
        ordered_factory(entries, ["user_id"], [desc("follower_count"), "friend_id"])
        .running_sum(left=lit(1))
        .result()
        .where(
            f"follower_count > 1 AND left * {min_similarity.denominator} >= friend_count * {min_similarity.numerator}"
        )
        .select("user_id", "friend_id", "friend_count", "left")
    )


def _find_candidate_pairs(
    adjacency: FriendLists, min_similarity: Fraction
) -> DataFrame:
    prefixes = materialize(
        _get_prefix_entries(adjacency, min_similarity), "rarest-friends"
    )
    join_keys = ["friend_id"]
    (hot_keys,) = find_hot_keys(prefixes, join_keys)
    prefixes_a, prefixes_b = (
        prefixes.selectExpr(
            *join_keys,
            f"user_id AS list_{side}",
            f"friend_count AS size_{side}",
            f"left AS left_{side}",
        )
        for side in "ab"
    )
    return (
        skew_join(
            prefixes_a, prefixes_b, join_keys, left_hot=hot_keys, right_hot=hot_keys
        )
        .where(
            f"list_a < list_b AND {_meets_threshold_sql(min_similarity, 'least(left_a, left_b)')}"
        )
        .select("list_a", "list_b", "size_a", "size_b")
        .distinct()
    )


def _verify_pairs(
    candidate_pairs: DataFrame, adjacency: FriendLists, min_similarity: Fraction
) -> DataFrame:
    candidate_pairs = materialize(candidate_pairs, "likely-couples")
    (hot_keys,) = find_hot_keys(candidate_pairs, ["list_a"])
    edges_b = adjacency.edges().withColumnRenamed("user_id", "list_b")
    return (
        adjacency.send(candidate_pairs, "list_a", hot_keys)
        .join(edges_b, ["list_b", "friend_id"], "left_semi")
        .groupBy(*candidate_pairs.columns)
        .agg(count("*").alias("shared"))
        .where(_meets_threshold_sql(min_similarity, "shared"))
        .selectExpr(
            "list_a",
            "list_b",
            "shared AS shared_friends",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def _meets_threshold_sql(min_similarity: Fraction, overlap_sql: str) -> str:
    """Build a SQL predicate that checks the Jaccard threshold using integer arithmetic."""
    return f"{overlap_sql} * {min_similarity.denominator} >= (size_a + size_b - {overlap_sql}) * {min_similarity.numerator}"
