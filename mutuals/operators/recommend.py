"""Rank each user's friends of friends by mutual friend count or a related metric.

Every function takes a raw link table, which may contain nulls, self-links and duplicates, and
returns at most ``n`` rows per user, numbered by ``rank``. Ties go to the lower candidate id. An
``n`` of None keeps every candidate, and an ``n`` below 1 keeps none.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, greatest, least, sort_array

from mutuals.functions import score
from mutuals.operators.best import find_top_candidates
from mutuals.operators.candidates import find_enriched_candidates
from mutuals.operators.links import (
    LINK_KEYS,
    PAIR_KEYS,
    to_bidirectional_links,
    filter_valid_links,
)
from mutuals.operators.lists import FriendLists, friend_lists, build_reciprocal_lists
from mutuals.operators.mutual_friends import mutual_friends
from mutuals.operators.ordered import Limit
from mutuals.operators.scoring import attach_profiles
from mutuals.operators.skew import lookup_join
from mutuals.reading import Reading
from mutuals.sources.dataset import ATTRIBUTES
from mutuals.sources.scratch import materialize


def legacy_search_kwargs(links: DataFrame, scope: Sequence[str] = ()) -> dict[str, Any]:
    """Build the keyword arguments that make a candidate search also compute ``mutual_id_sum``.

    Under the legacy rules, each duplicate link contributes its own paths. Duplicates are counted
    and applied as multipliers rather than joined. The sum is a decimal because summing 64-bit ids
    can overflow a long.
    """
    first_hop = FriendLists.pack(
        filter_valid_links(links, scope), scope, count_copies=True
    )
    second_hop = first_hop.transform(
        lambda blocks: blocks.withColumnRenamed("copies", "onward_copies")
    )
    id_sum = expr("CAST(via_id AS DECIMAL(38, 0)) * copies * onward_copies")
    return {"first": first_hop, "second": second_hop, "sums": {"mutual_id_sum": id_sum}}


def recommend(
    links: DataFrame,
    n: Limit = 1,
    reading: Reading | str = Reading.DOCUMENTED,
    scope: Sequence[str] = (),
    by_parts: bool = False,
) -> DataFrame:
    """Recommend the ``n`` candidates with the most mutual friends for each user.

    Returns ``user_id``, ``candidate_id``, ``mutual_count`` and ``rank``. The legacy ``reading``
    ranks by an additional column, ``mutual_id_sum``. Rows with different ``scope`` values belong to
    separate networks, all processed in the same job. ``by_parts`` returns the same rows with less
    shuffle data, at the cost of running Python on the executors.
    """
    if Reading(reading) is Reading.AS_CODED:
        return find_top_candidates(
            n=n, by="mutual_id_sum", **legacy_search_kwargs(links, scope)
        )
    return find_top_candidates(friend_lists(links, scope), n, by_parts=by_parts)


def recommend_for(
    users: DataFrame | None, lists: FriendLists, n: int | None, by_parts: bool = False
) -> DataFrame:
    """Compute the ``recommend`` results for only the distinct ``users`` (all users if None)."""
    first_hop = lists if users is None else lists.join(users, "left_semi")
    return find_top_candidates(first_hop, n, lists, by_parts=by_parts)


def by_probability(links: DataFrame, profiles: DataFrame, n: int | None) -> DataFrame:
    """Score every candidate before taking the top ``n``, so demographics determine the ranking."""
    candidates = find_enriched_candidates(
        friend_lists(links), profiles.select("user_id", *ATTRIBUTES)
    )
    probability = score.probability().alias("probability")
    scored = candidates.transform(
        lambda pairs: pairs.select(*PAIR_KEYS, "mutual_count", probability)
    )
    return scored.top(n, "probability", "mutual_count")


def recommend_by_adamic_adar(links: DataFrame, n: int | None) -> DataFrame:
    """Rank by Adamic-Adar ``strength``, where a mutual friend with d friends adds 1 / ln(1 + d).

    Weights are decimals with a scale of 6, so summation order cannot affect ties.
    """
    lists = friend_lists(links)
    weight = expr("CAST(1 / ln(1 + friend_count) AS DECIMAL(8, 6))")
    weighted_lists = lists.with_friend_counts().transform(
        lambda blocks: blocks.withColumn("weight", weight)
    )
    top_candidates = find_top_candidates(
        lists, n, weighted_lists, sums={"strength": col("weight")}, by="strength"
    )
    return top_candidates.withColumn("strength", col("strength").cast("double"))


def recommend_by_jaccard(links: DataFrame, n: int | None) -> DataFrame:
    """Rank by Jaccard index (``overlap``) of the user's friends and the candidate's followers."""
    lists = friend_lists(links)
    candidates = find_enriched_candidates(
        lists, materialize(lists.degrees(), "degrees"), by_parts=True
    )
    union_size = "user_friend_count + candidate_follower_count - mutual_count"
    overlap = expr(f"mutual_count / ({union_size}) AS overlap")
    scored = candidates.transform(
        lambda pairs: pairs.select(*PAIR_KEYS, "mutual_count", overlap)
    )
    return scored.top(n, "overlap", "mutual_count")


def recommend_via_two_way_friends(links: DataFrame, n: int | None) -> DataFrame:
    """Traverse only reciprocal links, while still excluding everyone the user already lists."""
    return find_top_candidates(
        build_reciprocal_lists(links), n, excluded=[friend_lists(links)]
    )


def recommend_within_city(
    links: DataFrame, profiles: DataFrame, n: int | None
) -> DataFrame:
    """Recommend only candidates in the user's city; mutual friends may live anywhere.

    The first hop is tagged with the user's city and the second with the candidate's. The city is
    part of the join key, so paths to candidates in other cities are never generated.
    """
    links = filter_valid_links(links)
    cities = profiles.select("user_id", "city").dropna()

    def build_city_lists(id_col: str) -> FriendLists:
        links_with_city = lookup_join(
            links, cities.withColumnRenamed("user_id", id_col), [id_col]
        )
        return FriendLists.pack(
            materialize(links_with_city, "links-by-city"), scope=["city"]
        )

    top_candidates = find_top_candidates(
        build_city_lists("user_id"), n, build_city_lists("friend_id")
    )
    return top_candidates.select(*PAIR_KEYS, "city", "mutual_count", "rank")


def recommend_excluding_rejected(
    links: DataFrame, showings: DataFrame, events: DataFrame, n: int | None
) -> DataFrame:
    """Recommend candidates, excluding anyone the user dismissed, removed or was removed by."""
    dismissed = showings.where("NOT accepted").selectExpr(
        "user_id", "candidate_id AS friend_id"
    )
    removed = to_bidirectional_links(events.where("kind = 'remove'"), LINK_KEYS)
    rejected = friend_lists(dismissed.unionByName(removed))
    return find_top_candidates(friend_lists(links), n, excluded=[rejected])


def recommend_with_reasons(links: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Return recommendations with their ``mutual_friends`` and flags for shared attributes.

    Mutual friends are looked up after the top-``n`` filter, so discarded pairs need no arrays.
    """
    lists = friend_lists(links)
    top_candidates = materialize(find_top_candidates(lists, n), "suggestions")
    with_mutual_friends = (
        mutual_friends(top_candidates, lists)
        .groupBy(*top_candidates.columns)
        .agg(sort_array(collect_list("via_id")).alias("mutual_friends"))
    )
    flags = score.rule_flags()
    return attach_profiles(with_mutual_friends, profiles).select(
        *with_mutual_friends.columns,
        flags["same_gender"].alias("same_gender"),
        flags["same_city"].alias("same_city"),
        flags["age_gap_under_5"].alias("close_in_age"),
        flags["both_educated"].alias("both_educated"),
    )


def find_reciprocal_suggestions(suggestions: DataFrame) -> DataFrame:
    """Return the pairs of users who are suggested to each other; ``user_a`` is the lower id."""
    side_conditions = {"a": "user_id < candidate_id", "b": "user_id > candidate_id"}
    return (
        suggestions.groupBy(
            least(*PAIR_KEYS).alias("user_a"), greatest(*PAIR_KEYS).alias("user_b")
        )
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE {condition}) AS {name}_for_{side}")
                for side, condition in side_conditions.items()
                for name in ("rank", "mutual_count")
            )
        )
        .dropna()
    )
