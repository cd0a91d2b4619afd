"""Tests that the shortest-path search drops settled vertices from later iterations."""

from itertools import pairwise

from mutuals.graph.spreading import compute_shortest_paths
from tests.support import brute_force
from tests.support.frames import frame, rows_of
from tests.support.spies import row_count, tables_written


def test_chain_traversal_excludes_settled_vertices(spark):
    edges = [*((0, leaf) for leaf in range(100, 600)), *pairwise(range(9)), (-1, -2)]
    links = [link for a, b in edges for link in ((a, b), (b, a))]
    with tables_written("distances", row_count) as row_counts:
        rows = rows_of(compute_shortest_paths(frame(spark, "friendships", links)))
    assert rows == brute_force.degrees_of_separation(brute_force.two_way_sets(links))
    assert max(row_counts[2:]) < 10


def test_no_shortcuts_are_built_while_frontier_grows(spark):
    links = [
        link
        for child in range(2, 256)
        for link in ((child, child // 2), (child // 2, child))
    ]
    with tables_written("shortcuts", row_count) as row_counts:
        rows = rows_of(
            compute_shortest_paths(frame(spark, "friendships", links), source=1)
        )
    assert rows == [
        (user, user.bit_length() - 1, user // 2 or None) for user in range(1, 256)
    ]
    assert row_counts == []
