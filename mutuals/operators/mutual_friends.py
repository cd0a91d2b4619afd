"""Find the mutual friends of given pairs without generating every user's candidates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from mutuals.operators.links import PAIR_KEYS
from mutuals.operators.lists import FriendLists
from mutuals.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    lookup_join,
    rows_per_slice,
    skew_join,
)
from mutuals.sources.scratch import materialize

# Lists up to this length are scanned once per pair, however many pairs their owner has.
_SHORT_LIST_LENGTH = 100


def mutual_friends(
    pairs: DataFrame, first_hop: FriendLists, second_hop: FriendLists | None = None
) -> DataFrame:
    """Return one row per pair and ``via_id`` on a path user -> ``via_id`` -> candidate.

    The user's links come from ``first_hop`` and the friend's from ``second_hop``, which defaults
    to ``first_hop``. The traversal starts from the user's friends. Where that is expensive, it
    starts from the candidate's followers instead, unless the candidate has the higher degree.
    ``pairs`` is scanned more than once.
    """
    second_hop = second_hop or first_hop
    hot_users, hot_candidates = find_hot_keys(pairs, ["user_id"], ["candidate_id"])
    first_edges = first_hop.edges().selectExpr("user_id", "friend_id AS via_id")
    second_edges = second_hop.edges().selectExpr(
        "user_id AS via_id", "friend_id AS candidate_id"
    )
    hot_lists = _find_hot_lists(first_hop, hot_users)
    sized_pairs = hot_lists.with_size(pairs, ["user_id"], "_cost")
    sized_pairs = second_hop.popular.with_size(
        sized_pairs, ["candidate_id"], "_followers"
    )
    use_reverse = col("_cost") / _skew_weight_per_friend(pairs) > col("_followers")

    forward_paths = first_hop.send(
        sized_pairs.where(~use_reverse).select(pairs.columns), hot=hot_users
    )
    from_user = forward_paths.selectExpr(*pairs.columns, "friend_id AS via_id")
    join_keys = ["via_id", "candidate_id"]
    (hot_edges,) = (
        find_hot_keys(from_user, join_keys) if hot_candidates else [NO_HOT_KEYS]
    )
    from_user = skew_join(
        from_user, second_edges, join_keys, "left_semi", left_hot=hot_edges
    )
    if not hot_lists:
        return from_user
    from_candidate = skew_join(
        sized_pairs.where(use_reverse).select(pairs.columns),
        second_edges,
        ["candidate_id"],
        left_hot=hot_candidates,
        right_hot=second_hop.popular,
    ).join(first_edges, ["user_id", "via_id"], "left_semi")
    return from_user.unionByName(from_candidate)


def _skew_weight_per_friend(df: DataFrame) -> float:
    """Return the weight that makes a list hot if it exceeds a slice or ``_SHORT_LIST_LENGTH``."""
    return max(rows_per_slice(df.sparkSession) / _SHORT_LIST_LENGTH, 1)


def _find_hot_lists(lists: FriendLists, hot_users: HotKeys) -> HotKeys:
    """Return weighted lengths of long lists and of hot users' lists over the short-list limit."""
    if not hot_users and not lists.long:
        return NO_HOT_KEYS
    lengths = hot_users.with_size(lists.friend_counts(), ["user_id"], "pairs")
    expensive_lists = lengths.where(
        f"pairs > 0 OR friend_count > {rows_per_slice(lengths.sparkSession)}"
    )
    weight = col("friend_count") * _skew_weight_per_friend(expensive_lists)
    return find_hot_keys(expensive_lists, ["user_id"], weight=weight)[0]


def count_mutual_friends(
    pairs: DataFrame, first_hop: FriendLists, second_hop: FriendLists | None = None
) -> DataFrame:
    """Add ``mutual_count`` to a DataFrame with one row per pair, keeping zero counts."""
    pairs = materialize(pairs, "pairs")
    matches = mutual_friends(pairs, first_hop, second_hop).unionByName(
        pairs, allowMissingColumns=True
    )
    return matches.groupBy(*pairs.columns).agg(count("via_id").alias("mutual_count"))


def with_mutual_count(df: DataFrame, lists: FriendLists) -> DataFrame:
    """Add ``mutual_count`` to rows that may contain duplicate pairs, computing it once per pair."""
    return lookup_join(
        df, count_mutual_friends(df.select(*PAIR_KEYS).distinct(), lists), PAIR_KEYS
    )


def classify_pair_relations(pairs: DataFrame, lists: FriendLists) -> DataFrame:
    """Label each distinct pair as self, friend, candidate or stranger, with ``mutual_count``."""
    typed_pairs = pairs.selectExpr(
        "CAST(user_id AS BIGINT)", "CAST(candidate_id AS BIGINT)"
    )
    friend_pairs = lists.pairs().withColumn("listed", lit(True))
    relation = (
        when(col("user_id") == col("candidate_id"), "self")
        .when(col("listed"), "friend")
        .when(col("mutual_count") > 0, "candidate")
        .otherwise("stranger")
    )
    return (
        count_mutual_friends(typed_pairs.dropna().distinct(), lists)
        .join(friend_pairs, PAIR_KEYS, "left")
        .select(*PAIR_KEYS, "mutual_count", relation.alias("relation"))
    )
