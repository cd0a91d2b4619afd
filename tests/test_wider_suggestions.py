"""Compare iterative and approximate suggestion methods with brute-force references."""

from random import Random

import numpy as np
import pytest
from mutuals.operators import exposure
from mutuals.operators.recommend import recommend
from mutuals.operators.skew import ROWS_PER_SLICE_SETTING
from tests.support import awkward, brute_force
from tests.support.frames import frame, rows_of, checks_query

EDGE_CASE_FRIENDSHIPS = awkward.build_tables()["friendships"]


def shortlists(links):
    return brute_force.suggestions(brute_force.friend_sets(links), 10)


@checks_query("recommend_exposure_capped", "medium", "awkward")
def test_capped_exposure_matches_sequential_allocation(rows, stored):
    assert rows == brute_force.allocate_suggestions(
        shortlists(stored("friendships")), 3, 20
    )


def test_tight_exposure_caps(spark, tiny_slices):
    suggestions = recommend(frame(spark, "friendships", EDGE_CASE_FRIENDSHIPS), 10)
    capped_df = exposure.cap_exposure(suggestions, per_user=2, per_candidate=2)
    assert rows_of(capped_df) == brute_force.allocate_suggestions(
        shortlists(EDGE_CASE_FRIENDSHIPS), 2, 2
    )


def assert_undirected_suggestions(rows, links):
    neighbours = brute_force.neighbour_sets(links)
    expected = brute_force.suggestions(neighbours, 10)
    brute_force.assert_ranked(rows, 10)
    assert {row[0] for row in rows} == {row[0] for row in expected}
    for user, candidate, mutual_count, _ in rows:
        assert candidate != user and candidate not in neighbours[user]
        assert mutual_count == len(neighbours[user] & neighbours[candidate]) > 0
    assert sum(row[2] for row in rows) == sum(row[2] for row in expected)


@checks_query("approx_recommend_undirected", "medium", "awkward")
def test_undirected_suggestions(rows, stored):
    assert_undirected_suggestions(rows, stored("friendships"))


def assert_random_walk_suggestions(rows, links):
    friends = brute_force.friend_sets(links)
    indices, visits = brute_force.expected_walk_visits(friends)
    affinity = visits / visits.sum(axis=1, keepdims=True)
    for user, index in indices.items():
        affinity[
            index, [indices[excluded] for excluded in [user, *friends.get(user, ())]]
        ] = 0
    exact = np.array(
        [affinity[indices[user], indices[candidate]] for user, candidate, *_ in rows]
    )

    brute_force.assert_ranked(rows, 10)
    assert exact.min() > 1e-12
    assert np.mean(np.abs(exact - [row[2] for row in rows]) <= 0.02) >= 0.95
    assert exact.sum() >= 0.85 * np.sort(affinity, axis=1)[:, -10:].sum()
    assert len(rows) == np.minimum((affinity > 1e-12).sum(axis=1), 10).sum()


@checks_query("recommend_random_walk", "small", "medium", "awkward")
def test_random_walk(rows, stored):
    assert_random_walk_suggestions(rows, stored("friendships"))
