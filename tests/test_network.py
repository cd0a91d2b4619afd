"""Tests comparing whole-graph algorithms with brute-force implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from mutuals.graph import components, cores, similar_lists, spreading
from mutuals.operators.skew import ROWS_PER_SLICE_SETTING
from tests.support import brute_force
from tests.support.awkward import LARGEST
from tests.support.frames import frame, links_frame, rows_of, checks_query, settings


@pytest.fixture
def links(stored):
    return stored("friendships")


def test_long_chain_is_one_connected_component(spark):
    chain = frame(spark, "friendships", list(pairwise(range(50_000))))
    assert rows_of(components.find_connected_components(chain)) == [
        (user, 0, 50_000) for user in range(50_000)
    ]


def test_shortest_paths_from_explicit_source(spark):
    links = links_frame(spark, {1: [2], 2: [1, 3], 3: [2, 4], 8: [9], 9: [8]})
    assert rows_of(spreading.compute_shortest_paths(links, source=3)) == [
        (1, 2, 2),
        (2, 1, 3),
        (3, 0, None),
        (8, None, None),
        (9, None, None),
    ]


def dense_graph_with_tail(tail_length):
    """Build a dense subgraph attached to a ladder graph that ends in a chain of very large IDs."""
    dense_edges = [
        (member, hub) for member in range(8, 16 * tail_length) for hub in range(4)
    ]
    rails = [[8, *range(-2 - side, -2 * tail_length, -2)] for side in (0, 1)]
    ladder = [*pairwise(rails[0]), *pairwise(rails[1]), *zip(*rails)]
    chain = list(pairwise([rails[0][-1], *range(LARGEST, LARGEST - tail_length, -1)]))
    return [link for a, b in dense_edges + ladder + chain for link in ((a, b), (b, a))]


@pytest.mark.parametrize("tail, rows_per_slice", [(1_000, 10_000), (4, 1)])
def test_iterative_algorithms_converge_on_graph_with_tail(spark, tail, rows_per_slice):
    rows = dense_graph_with_tail(tail)
    known_cities = {0: 7, -2: LARGEST, -3: 5}
    links = frame(spark, "friendships", rows)
    friends = brute_force.two_way_sets(rows)
    profiles = frame(spark, "user_id BIGINT, city BIGINT", list(known_cities.items()))
    with settings(spark, {ROWS_PER_SLICE_SETTING: rows_per_slice}):
        assert rows_of(cores.compute_core_numbers(links)) == brute_force.core_numbers(
            friends
        )
        assert rows_of(
            spreading.compute_shortest_paths(links)
        ) == brute_force.degrees_of_separation(friends)
        inferred = spreading.infer_cities(links, profiles)
        assert rows_of(inferred) == brute_force.inferred_cities(friends, known_cities)


@pytest.mark.parametrize("tenths", [4, 7])
def test_similar_lists_match_brute_force_with_high_overlap(spark, tiny_slices, tenths):
    rng = random.Random(1)
    friends = {user: set(rng.sample(range(20), 12)) for user in range(100, 250)}
    actual = rows_of(
        similar_lists.similar_lists(links_frame(spark, friends), tenths / 10)
    )
    assert actual == brute_force.similar_lists(friends, tenths) and len(actual) > 50


@checks_query("approx_degree_quantiles", "small", "awkward")
def test_degree_quantiles(rows, links, stored):
    cities = {row[0]: row[3] for row in stored("profiles") if row[3] is not None}
    degrees = defaultdict(list)
    for user, neighbors in brute_force.friend_sets(links).items():
        for label in ("all", str(cities.get(user, "unknown"))):
            degrees[label].append(len(neighbors))
    assert [row[:3] for row in rows] == sorted(
        (k, len(v), max(v)) for k, v in degrees.items()
    )
    for label, count, _, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                i
                for i, degree in enumerate(sorted(degrees[label]), 1)
                if degree == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )
