"""Connected components of the full graph and of each user's ego network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, expr

from mutuals.graph.triangles import neighbour_counts, find_triangles
from mutuals.operators.links import (
    LINK_KEYS,
    to_bidirectional_links,
    ties,
    two_way_ties,
)
from mutuals.operators.skew import HotKeys, find_hot_keys, lookup_join, skew_join
from mutuals.sources.scratch import LoopState, materialize, materialize_with_count

_EDGE_COLUMNS = ("low_id", "high_id")


def label_connected_components(
    edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Assign each vertex (``member``) a ``label`` that identifies its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each vertex merges into the vertex
    with the lowest hash among itself and its neighbours, repeating until no edges remain. The graph
    shrinks by a constant factor per iteration, regardless of its diameter. Each label is the id of
    a vertex in the component.
    """
    state, merges = LoopState("contracted"), []
    edges, metrics = state.save(edges.select(*scope, *_EDGE_COLUMNS), left=count("*"))
    while metrics["left"] or not merges:
        merges.append(
            materialize_with_count(
                _find_merge_targets(edges, scope, len(merges)), "merges"
            )
        )
        endpoint_hot_keys = find_hot_keys(
            edges,
            *([*scope, endpoint] for endpoint in _EDGE_COLUMNS),
            row_count=metrics["left"],
        )
        contracted = _contract_edges(edges, merges[-1][0], scope, endpoint_hot_keys)
        edges, metrics = state.save(contracted, left=count("*"))

    (labels, _), join_keys = merges.pop(), [*scope, "label"]
    for previous_labels, row_count in reversed(merges):
        final_labels = labels.selectExpr(
            *scope, "member AS label", "label AS final_label"
        )
        labels = lookup_join(
            previous_labels, final_labels, join_keys, "left", row_count=row_count
        ).selectExpr(*scope, "member", "coalesce(final_label, label) AS label")
    return labels


def _find_merge_targets(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    merge_target_sql = (
        f"IF(xxhash64({seed}, low_id) < xxhash64({seed}, high_id), low_id, high_id)"
    )
    return (
        edges.withColumn("label", expr(merge_target_sql))
        .withColumn("member", explode(array(*_EDGE_COLUMNS)))
        .groupBy(*scope, "member")
        .agg(expr(f"min_by(label, xxhash64({seed}, label)) AS label"))
    )


def _contract_edges(
    edges: DataFrame,
    merge_targets: DataFrame,
    scope: Sequence[str],
    endpoint_hot_keys: Sequence[HotKeys],
) -> DataFrame:
    for endpoint, hot_keys in zip(_EDGE_COLUMNS, endpoint_hot_keys):
        endpoint_targets = merge_targets.selectExpr(
            *scope, f"member AS {endpoint}", f"label AS merged_{endpoint}"
        )
        edges = skew_join(
            edges, endpoint_targets, [*scope, endpoint], left_hot=hot_keys
        )
    return (
        edges.where("merged_low_id <> merged_high_id")
        .selectExpr(
            *scope,
            "least(merged_low_id, merged_high_id) AS low_id",
            "greatest(merged_low_id, merged_high_id) AS high_id",
        )
        .distinct()
    )


def assign_group_ids(
    labels: DataFrame, prefix: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Replace each ``member``'s ``label`` with its group's minimum member id and size."""
    labels = materialize(labels, "labelled")
    group_keys = [*scope, "label"]
    groups = labels.groupBy(*group_keys).agg(
        F.min("member").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return lookup_join(labels, groups, group_keys).drop("label")


def _assign_components(
    vertices: DataFrame, edges: DataFrame, prefix: str, scope: Sequence[str] = ()
) -> DataFrame:
    labels = vertices.join(
        label_connected_components(edges, scope), [*scope, "member"], "left"
    )
    return assign_group_ids(
        labels.withColumn("label", coalesce("label", "member")), prefix, scope
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``component_size`` for every id, ignoring edge direction."""
    vertices = (
        links.select(explode(array(*LINK_KEYS)).alias("member")).dropna().distinct()
    )
    return _assign_components(vertices, ties(links), "component").withColumnRenamed(
        "member", "user_id"
    )


def find_friend_circles(links: DataFrame) -> DataFrame:
    """Group each user's reciprocal friends into connected components, excluding the user.

    Two friends of a user are adjacent if and only if the three form a triangle. All circles are
    computed as components of one graph, so a high-degree user's friends are spread across tasks too.
    """
    edges = materialize(two_way_ties(links), "two-way-ties")
    rotations_sql = (
        "array(struct(a u, b v, c w), struct(b u, a v, c w), struct(c u, a v, b w))"
    )
    ego_edges = find_triangles(edges, neighbour_counts(edges)).selectExpr(
        f"inline({rotations_sql}) AS (user_id, low_id, high_id)"
    )
    friends = to_bidirectional_links(edges).withColumnRenamed("friend_id", "member")
    circles = _assign_components(friends, ego_edges, "circle", scope=["user_id"])
    return circles.withColumnRenamed("member", "friend_id")
