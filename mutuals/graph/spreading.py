"""Shortest paths and label propagation over reciprocal friendships.

Advancing one hop per iteration would take one iteration per node on a chain. Both the distance
search and the city propagation therefore use path doubling in sparse regions of the graph.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lit, struct

from mutuals.operators.links import LINK_KEYS
from mutuals.operators.lists import FriendLists, build_reciprocal_lists
from mutuals.operators.skew import find_hot_keys, lookup_join, skew_join
from mutuals.sources.scratch import (
    GrowingTable,
    LoopState,
    materialize,
    materialize_with_count,
)

# Shortcuts are expensive in dense regions, so they are only built once plain BFS stalls: after this
# many iterations, when the frontier is below both the growth factor and the share of unvisited users.
_ROUNDS_BEFORE_SHORTCUTS = 4
_GROWTH = 1.25
_FAIR_SHARE = 0.125

# Only users with at most this many links, shortcuts or inputs are bypassed, to keep the work linear.
_LOW_DEGREE_THRESHOLD = 24


def commonest(votes: DataFrame, value_col: str) -> DataFrame:
    """Return the mode per ``friend_id``, keyed as ``user_id``. Ties go to the lowest value."""
    return (
        votes.groupBy(col("friend_id").alias("user_id"), value_col)
        .count()
        .groupBy("user_id")
        .agg(F.min(struct(-col("count"), value_col))[value_col].alias(value_col))
    )


def compute_shortest_paths(links: DataFrame, source: int | None = None) -> DataFrame:
    """Return each user's ``hops`` from the source and lowest-id predecessor, ``via_id``.

    The source defaults to the user with the most reciprocal friends.
    """
    lists = build_reciprocal_lists(links)
    degrees = lists.friend_counts()
    if source is None:
        seed = degrees.orderBy(desc("friend_count"), "user_id").limit(1)
    else:
        seed = degrees.where(col("user_id") == source)
    hops = _compute_distances(lists, seed)
    parents = (
        _find_predecessors(lists, hops)
        .groupBy("user_id")
        .agg(F.min("friend_id").alias("via_id"))
    )
    return (
        degrees.select("user_id")
        .join(hops, "user_id", "left")
        .join(parents, "user_id", "left")
    )


def infer_cities(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Infer each missing city as the most common one among the user's earliest-labelled friends."""
    lists = build_reciprocal_lists(links)
    known_cities = profiles.selectExpr("user_id", "bigint(city) AS city").dropna()
    hops = _compute_distances(lists, known_cities)
    cities = _propagate_cities(
        _find_predecessors(lists, hops.join(known_cities, "user_id", "left"))
    )
    return (
        lists.friend_counts()
        .join(hops, "user_id", "left")
        .where("hops IS DISTINCT FROM 0")
        .join(cities, "user_id", "left")
        .selectExpr("user_id", "city AS inferred_city", "hops AS round_no")
    )


def _compute_distances(lists: FriendLists, seeds: DataFrame) -> DataFrame:
    """Compute the ``hops`` from the nearest seed for every reachable user.

    Users whose distance improved propagate it to their friends until convergence. A shortcut has
    the length of a real path, so relaxing shortcuts too can only speed up convergence. After r
    iterations all distances up to r are final. Whenever half of the remaining users have propagated
    a final distance, they and their lists are pruned from later iterations.
    """
    state = LoopState("distances")
    shortcuts = GrowingTable("shortcuts")
    hops = materialize(
        seeds.selectExpr("user_id", "0 AS hops", "true AS is_news"), "seeds"
    )
    settled = []
    new_shortcuts = None
    shortcut_count = None
    unsettled = None
    user_count = lists.blocks.count()
    frontier_size = 0
    has_stalled = False
    span = 1
    for iteration in count(1):
        frontier = hops.where("is_news")
        messages = [lists.send(frontier).selectExpr("friend_id", "hops + 1")]
        if new_shortcuts is not None:
            messages.append(_follow_shortcuts(shortcuts.read(), frontier))
        elif has_stalled:
            new_shortcuts, shortcut_count = shortcuts.add(
                _get_low_degree_links(lists, hops)
            )
        if shortcut_count:
            new_shortcuts, shortcut_count = shortcuts.add(
                _double_shortcuts(new_shortcuts, span, shortcuts.read())
            )
            span *= 2
            messages.append(_follow_shortcuts(new_shortcuts, hops))

        candidates = reduce(DataFrame.union, messages).withColumn("is_news", lit(True))
        by_user = (
            hops.withColumn("is_news", lit(False)).union(candidates).groupBy("user_id")
        )
        is_improved = F.min(2 * col("hops") + col("is_news").cast("int")) % 2 == 1
        hops = by_user.agg(F.min("hops").alias("hops"), is_improved.alias("is_news"))
        is_settled = expr(f"NOT is_news AND hops <= {iteration}")
        hops, metrics = state.save(
            hops.join(unsettled, "user_id", "left_semi") if settled else hops,
            news=count_if("is_news"),
            settled=count_if(is_settled),
            reached=F.count("*"),
        )
        if not metrics["news"]:
            return reduce(DataFrame.union, settled, hops).drop("is_news")
        stall_threshold = min(
            _GROWTH * frontier_size, _FAIR_SHARE * (user_count - metrics["reached"])
        )
        frontier_size = metrics["news"]
        has_stalled = (
            iteration >= _ROUNDS_BEFORE_SHORTCUTS and frontier_size < stall_threshold
        )
        if 2 * metrics["settled"] >= user_count:
            settled.append(materialize(hops.where(is_settled), "settled"))
            hops = hops.where(~is_settled)
            lists = lists.join(settled[-1], "left_anti").materialized()
            remaining_users = lists.blocks.select("user_id").distinct()
            unsettled, user_count = materialize_with_count(remaining_users, "unsettled")


def _follow_shortcuts(shortcuts: DataFrame, hops: DataFrame) -> DataFrame:
    return hops.join(shortcuts, "user_id").selectExpr("friend_id", "hops + span")


def _get_low_degree_links(lists: FriendLists, visited: DataFrame) -> DataFrame:
    """Return the links among unvisited low-degree users, plus zero-length self-loops."""
    low_degree = lists.friend_counts().where(
        col("friend_count") <= _LOW_DEGREE_THRESHOLD
    )
    unvisited = low_degree.select("user_id").join(visited, "user_id", "left_anti")
    blocks = lists.join(unvisited, "left_semi").blocks
    edges = blocks.selectExpr(
        "user_id", "explode(array_append(friends, user_id)) AS friend_id"
    )
    subgraph = skew_join(
        edges, unvisited.toDF("friend_id"), ["friend_id"], left_hot=lists.popular
    )
    return subgraph.selectExpr(*LINK_KEYS, "int(user_id <> friend_id) AS span")


def _double_shortcuts(
    shortcuts: DataFrame, span: int, existing: DataFrame
) -> DataFrame:
    """Self-join shortcuts of ``span`` hops to double their length; both may be up to two hops short.

    Detours and backtracking paths would accumulate, so they are pruned when a shorter joined path
    or ``existing`` shortcut reveals them.
    """
    second_leg = shortcuts.toDF("via_id", "friend_id", "onward_span")
    return (
        shortcuts.withColumnRenamed("friend_id", "via_id")
        .join(second_leg, "via_id")
        .unionByName(
            existing.withColumn("onward_span", lit(0)), allowMissingColumns=True
        )
        .repartition("user_id")
        .groupBy(*LINK_KEYS)
        .agg(F.min(col("span") + col("onward_span")).alias("span"))
        .where(f"span >= {2 * span - 2}")
        .withColumn("ends", expr("count(*) OVER (PARTITION BY user_id)"))
        .where(col("ends") <= _LOW_DEGREE_THRESHOLD)
        .drop("ends")
    )


def _find_predecessors(lists: FriendLists, hops: DataFrame) -> DataFrame:
    """Return the links to friends one hop closer to a seed, with those friends' extra columns."""
    own_hops = hops.where("hops > 0").selectExpr("user_id", "hops AS own_hops")
    return (
        lists.join(own_hops)
        .fetch(hops)
        .where("hops < own_hops")
        .drop("hops", "own_hops")
    )


def _propagate_cities(predecessors: DataFrame) -> DataFrame:
    """Assign each user the most common ``city`` of their predecessors, once all are resolved.

    An input is either a city or an unresolved ``friend_id``. A user with a single input copies it,
    and a user with two votes takes the minimum city. This allows pointer jumping: a dependency on a
    user who copies, or between two users who take the minimum, is replaced by that user's inputs.
    """
    predecessors, row_count = materialize_with_count(predecessors, "nearer-friends")
    rules = predecessors.groupBy("user_id").agg((F.count("*") > 2).alias("by_vote"))
    inputs = lookup_join(
        predecessors, rules, ["user_id"], row_count=row_count
    ).selectExpr(
        "user_id",
        "by_vote",
        "nvl2(city, NULL, friend_id) AS friend_id",
        "city",
        "1L AS votes",
    )
    state = LoopState("city-inputs")
    tallies = GrowingTable("city-tallies")
    while True:
        votes = expr("IF(by_vote, sum(votes), 1L) AS votes")
        merged = inputs.groupBy(*LINK_KEYS, "by_vote", "city").agg(votes)
        inputs, metrics = state.save(
            merged, size=F.count("*"), awaited=F.count("friend_id")
        )
        tally, _ = tallies.add(
            inputs.groupBy("user_id").agg(
                F.count("*").alias("inputs"),
                (F.count("friend_id") == 0).alias("is_decided"),
                F.min(struct(-col("votes"), "city"))["city"].alias("choice"),
            )
        )
        resolved = tallies.read().where("is_decided")
        if not metrics["awaited"]:
            return resolved.selectExpr("user_id", "choice AS city")

        hot_users, hot_friends = find_hot_keys(
            inputs, *([key] for key in LINK_KEYS), row_count=metrics["size"]
        )
        unresolved = skew_join(
            inputs, tally.where("NOT is_decided"), ["user_id"], left_hot=hot_users
        )
        substitutes = (
            unresolved.where(
                f"inputs = 1 OR NOT by_vote AND inputs <= {_LOW_DEGREE_THRESHOLD}"
            )
            .selectExpr("user_id", "friend_id", "city", "inputs = 1 AS is_copy")
            .union(resolved.selectExpr("user_id", "NULL", "choice", "true"))
            .selectExpr(
                "user_id AS friend_id",
                "struct(friend_id, city) AS stand_in",
                "explode(IF(is_copy, array(false, true), array(false))) AS by_vote",
            )
        )
        join_keys = ["friend_id", "by_vote"]
        inputs = (
            skew_join(
                unresolved,
                substitutes,
                join_keys,
                "left",
                left_hot=hot_friends,
                hot_on=["friend_id"],
            )
            .withColumn("input", coalesce("stand_in", struct("friend_id", "city")))
            .select("user_id", "by_vote", "input.*", "votes")
        )
