"""Triangle enumeration and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from mutuals.operators.candidates import two_hop_paths
from mutuals.operators.links import PAIR_KEYS, to_bidirectional_links, ties
from mutuals.operators.lists import FriendLists
from mutuals.operators.skew import find_hot_keys, skew_join
from mutuals.sources.scratch import materialize


def neighbour_counts(edges: DataFrame) -> DataFrame:
    """Compute and materialize the ``neighbour_count`` of each ``user_id`` in the undirected edges."""
    degrees = (
        to_bidirectional_links(edges)
        .groupBy("user_id")
        .agg(count("*").alias("neighbour_count"))
    )
    return materialize(degrees, "neighbour-counts")


def find_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return each triangle once as ``a``, ``b`` and ``c``, given the edges' ``neighbour_counts``.

    Each edge is oriented towards its higher-degree endpoint, and a triangle is a two-hop path whose
    endpoints are also linked. Hubs then have few outgoing edges, which avoids pairing up all of
    their neighbours.
    """
    (hot_keys,) = find_hot_keys(degrees, ["user_id"], weight=col("neighbour_count"))
    for endpoint in ("low", "high"):
        endpoint_degrees = degrees.toDF(f"{endpoint}_id", f"{endpoint}_count")
        edges = skew_join(
            edges, endpoint_degrees, [f"{endpoint}_id"], left_hot=hot_keys
        )
    oriented_edges = edges.selectExpr(
        "IF(low_count <= high_count, low_id, high_id) AS user_id",
        "IF(low_count <= high_count, high_id, low_id) AS friend_id",
    )
    adjacency = FriendLists.pack(materialize(oriented_edges, "uphill-links"))
    triangles = two_hop_paths(adjacency).join(adjacency.pairs(), PAIR_KEYS, "left_semi")
    return triangles.selectExpr("user_id AS a", "via_id AS b", "candidate_id AS c")


def compute_clustering_coefficients(links: DataFrame) -> DataFrame:
    """Compute each user's triangle count, unlinked neighbour pairs and clustering coefficient."""
    edges = materialize(ties(links).select("low_id", "high_id"), "ties")
    degrees = neighbour_counts(edges)
    triangle_vertices = find_triangles(edges, degrees).selectExpr(
        "explode(array(a, b, c)) AS user_id"
    )
    return (
        degrees.join(triangle_vertices.groupBy("user_id").count(), "user_id", "left")
        .withColumn("triangle_count", coalesce("count", lit(0)))
        .withColumn("couples", expr("neighbour_count * (neighbour_count - 1) DIV 2"))
        .selectExpr(
            "user_id",
            "neighbour_count",
            "triangle_count",
            "couples - triangle_count AS open_pairs",
            "triangle_count / greatest(couples, 1) AS clustering",
        )
    )
