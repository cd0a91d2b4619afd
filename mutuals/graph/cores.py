"""K-core decomposition of the graph of reciprocal friendships."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, least, lit, when

from mutuals.graph.components import label_connected_components
from mutuals.operators.lists import FriendLists, build_reciprocal_lists
from mutuals.operators.skew import lookup_join
from mutuals.sources.scratch import LoopState, materialize

# Prune the working set once it has at least this many times as many edges as its active users do.
_SHRINK_FACTOR = 3

# A full cascade pass costs about this many iterations, so it runs at this interval.
_STEPS_PER_CASCADE = 12


def compute_core_numbers(links: DataFrame) -> DataFrame:
    """Compute each user's ``core_number``: the largest k for which the user is in the k-core.

    Each user's upper bound starts at their degree and is lowered to the largest k such that k
    neighbours have a bound of at least k (Montresor, De Pellegrini and Miorandi, 2013). The bounds
    are exact once none changes. Convergence has a long tail confined to a few core levels, so the
    working set is pruned to users at those levels and cascading decrements are applied in bulk.
    """
    adjacency = build_reciprocal_lists(links)
    degrees = adjacency.friend_counts().withColumnRenamed(
        "friend_count", "two_way_count"
    )
    bounds = materialize(
        degrees.withColumn("bound", col("two_way_count")), "core-bounds"
    )
    bound_snapshots, iteration_counter = [], count(1)
    while True:
        bounds, active_users = _refine_core_bounds(adjacency, bounds, iteration_counter)
        bound_snapshots.append(bounds.select("user_id", "bound"))
        if active_users is None:
            break
        adjacency = adjacency.join(
            _force_shuffle_join(active_users), "left_semi"
        ).materialized()
        referenced_users = adjacency.blocks.selectExpr(
            "explode(array_append(friends, user_id)) AS user_id"
        )
        bounds = bounds.join(
            _force_shuffle_join(referenced_users.distinct()), "user_id", "left_semi"
        )

    core_number = F.min("bound").cast("int").alias("core_number")
    return degrees.join(
        reduce(DataFrame.union, bound_snapshots).groupBy("user_id").agg(core_number),
        "user_id",
    )


def _refine_core_bounds(
    adjacency: FriendLists, bounds: DataFrame, iteration_counter: Iterator[int]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the tightened bounds and the users whose bound may still change (None if converged).

    A core level that loses no users in one iteration never loses any later. After the first
    iteration, only the neighbours of users whose bound changed are re-evaluated.
    """
    state = LoopState("core-bounds")
    frontier = adjacency
    is_active = lit(True)
    while True:
        current_bounds = _force_shuffle_join(bounds.select("user_id", "bound"))
        new_bounds = _compute_h_index(frontier.fetch(current_bounds))
        if next(iteration_counter) % _STEPS_PER_CASCADE == 0:
            candidate_bounds = new_bounds.union(
                _cascade_bound_decrements(adjacency, current_bounds)
            )
            new_bounds = candidate_bounds.groupBy("user_id").agg(
                F.min("supported").alias("supported")
            )
        bounds, metrics = state.save(
            bounds.join(_force_shuffle_join(new_bounds), "user_id", "left").selectExpr(
                "user_id",
                "two_way_count",
                "bound AS earlier",
                "least(bound, supported) AS bound",
            ),
            highest_left=expr("max(IF(bound < earlier, earlier, NULL))"),
            lowest_left=expr("min(IF(bound < earlier, bound + 1, NULL))"),
            undecided_links=F.sum(when(is_active, col("two_way_count")).otherwise(0)),
        )
        if metrics["highest_left"] is None:
            return bounds, None
        is_active = col("bound").between(
            metrics["lowest_left"], metrics["highest_left"]
        )
        if metrics["undecided_links"] * _SHRINK_FACTOR <= adjacency.link_count:
            return bounds, bounds.where(is_active)
        changed_users = _force_shuffle_join(bounds.where("bound < earlier"))
        affected_users = adjacency.send(changed_users).selectExpr(
            "friend_id AS user_id"
        )
        frontier = adjacency.join(
            _force_shuffle_join(affected_users.distinct()), "left_semi"
        )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since a broadcast would go through the driver on every iteration."""
    return df.hint("merge")


def _compute_h_index(neighbour_bounds: DataFrame) -> DataFrame:
    """Compute the h-index of neighbour bounds, pre-aggregating by bound to limit window skew."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy(desc("bound"))
    )
    return (
        neighbour_bounds.groupBy("user_id", "bound")
        .count()
        .withColumn("supported", least("bound", cumulative_count))
        .groupBy("user_id")
        .agg(F.max("supported").alias("supported"))
    )


def _cascade_bound_decrements(adjacency: FriendLists, bounds: DataFrame) -> DataFrame:
    """Return ``bound - 1`` for users whose bound is guaranteed to decrease.

    A supporter is a neighbour with an equal or higher bound. Users with no spare supporters form
    components within each level; if any member has too few, the whole component is decremented.
    """
    neighbour_bounds = adjacency.join(bounds.toDF("user_id", "level")).fetch(bounds)
    supporter_count = count_if(col("bound") >= col("level")).alias("supporters")
    critical_users = (
        neighbour_bounds.groupBy("user_id", "level")
        .agg(supporter_count)
        .where("supporters <= level")
    )
    critical_users = _force_shuffle_join(materialize(critical_users, "tight-users"))
    levels = critical_users.select("user_id", "level")
    edges = adjacency.join(levels).fetch(levels.toDF("user_id", "bound"))
    edges = edges.where("level = bound AND user_id < friend_id").select(
        "user_id", "friend_id"
    )
    labels = label_connected_components(edges.toDF("low_id", "high_id")).toDF(
        "user_id", "label"
    )
    labelled_users = materialize(critical_users.join(labels, "user_id"), "tight-groups")
    unsupported_labels = (
        labelled_users.where("supporters < level").select("label").distinct()
    )
    return lookup_join(
        labelled_users, _force_shuffle_join(unsupported_labels), ["label"]
    ).selectExpr("user_id", "level - 1")
