"""Tests that candidate pairs are enriched with profiles without rewriting the friend lists."""

from random import Random

from mutuals.learning.acceptance import recommend_by_acceptance
from mutuals.operators.candidates import find_enriched_candidates
from mutuals.operators.lists import friend_lists
from tests.support import brute_force
from tests.support.frames import at, frame, rows_of
from tests.support.spies import row_count, tables_written


def network():
    rng = Random(0)
    links = [
        (user, rng.randrange(-60, 60)) for user in range(-50, 50) for _ in range(4)
    ]
    values = [None, -1, 0, 1, 40, 2**63 - 1]
    profiles = [(user, *rng.choices(values, k=4)) for user in range(-40, 70)]
    return links + [(0, friend) for friend in range(40)], profiles


def test_partitioned_enrichment_matches_brute_force(spark, tiny_slices):
    links, profiles = network()
    lists = friend_lists(frame(spark, "friendships", links))
    enriched = find_enriched_candidates(
        lists, frame(spark, "profiles", profiles), by_parts=True
    )
    attributes = {user: fields for user, *fields in profiles}
    nulls = [None] * 4
    assert enriched.wide is not None
    assert rows_of(enriched.pairs()) == [
        (
            user,
            other,
            count,
            *attributes.get(user, nulls),
            *attributes.get(other, nulls),
        )
        for user, other, count, _ in brute_force.suggestions(
            brute_force.friend_sets(links), None
        )
    ]


def test_acceptance_ranking_writes_friend_lists_once(spark, tmp_path):
    links, profiles = network()
    impressions = [(k, k, k + 1, 1, k % 3 == 0, at(), at()) for k in range(30)]
    tables = {"shown_pairs": impressions, "friendships": links, "profiles": profiles}
    inputs = (frame(spark, name, rows) for name, rows in tables.items())
    with tables_written("friend-lists", row_count) as writes:
        ranked = recommend_by_acceptance(*inputs, str(tmp_path), None)
    expected = brute_force.suggestions(brute_force.friend_sets(links), None)
    assert [row[:2] for row in rows_of(ranked)] == [row[:2] for row in expected]
    assert len(writes) == 1
