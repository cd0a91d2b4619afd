"""Tests that a PageRank iteration shuffles one message per partition pair, not one row per link."""

from random import Random

import pytest

from mutuals.graph.pagerank import pagerank
from tests.support import brute_force
from tests.support.frames import frame, rows_of
from tests.support.spies import plan, tables_written


def reference_pagerank(links):
    adjacency, scores = brute_force.friend_sets(links), {
        node: 1 for link in links for node in link
    }
    for _ in range(200):
        previous_scores, scores = scores, dict.fromkeys(scores, 1)
        for user, friends in adjacency.items():
            for friend in friends:
                scores[friend] += 0.85 * previous_scores[user] / len(friends)
    return {user: score / sum(scores.values()) for user, score in scores.items()}


def test_iterations_avoid_per_link_rows_and_count_split_lists_once(spark, tiny_slices):
    rng = Random(0)
    links = [
        (user, rng.randrange(-200, 200)) for user in range(-150, 150) for _ in range(2)
    ]
    links += [(hub, friend) for hub in (3, 2**63 - 1) for friend in range(-200, 200)]
    links += [(user, 3) for user in range(100)]
    with tables_written("pagerank", plan) as plans:
        rows = rows_of(pagerank(frame(spark, "friendships", links)))
    expected = reference_pagerank(links)
    assert [user for user, _ in rows] == sorted(expected)
    assert dict(rows) == pytest.approx(expected, rel=0.01)
    assert sum(score for _, score in rows) == pytest.approx(1)
    assert plans and not any(
        "explode" in step_plan or "Join" in step_plan for step_plan in plans
    )
