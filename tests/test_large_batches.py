"""Tests that large batches scan the links once and shuffle compressed friend lists."""

from random import Random

import numpy as np

from mutuals.jobs.link_store import LinkStore
from mutuals.jobs.suggestion_store import SuggestionStore
from mutuals.operators.candidates import Lanes, find_top_candidates_partitioned
from mutuals.operators.lists import friend_lists
from mutuals.operators.parts import pack, unpack
from tests.support import brute_force
from tests.support.frames import at, frame, rows_of
from tests.support.spies import row_count, tables_written

EXTREMES = [-(2**63), -1, 0, 2**63 - 1]


def test_packed_arrays_round_trip_and_are_compact():
    sparse = np.random.default_rng(0).integers(0, 2**39, 10_000)
    arrays = [sparse, np.array(EXTREMES), np.full(5, 7), np.zeros(0, np.int64)]
    assert list(map(list, unpack(pack(arrays)))) == list(map(list, arrays))
    assert len(pack([sparse])) < 5 * len(sparse)


def test_partitioned_counts_are_exact_with_long_friend_list(spark, tiny_slices):
    rng = Random(0)
    users = [*EXTREMES, *range(1, 200)]
    links = [(user, rng.choice(users)) for user in users[:180] for _ in range(5)]
    links += [(7, friend) for friend in users[:60]] + [(8, 7), (500, 501)]
    lists = friend_lists(frame(spark, "friendships", links))
    assert Lanes.of(lists, lists).wide
    expected = brute_force.suggestions(brute_force.friend_sets(links), 3)
    assert rows_of(find_top_candidates_partitioned(lists, lists, 3)) == expected


def test_large_batch_refresh_does_not_materialize_nearby_links(spark, tmp_path):
    rng = Random(1)
    links = {tuple(rng.sample(range(300), 2)) for _ in range(1_200)}
    initial = sorted(links)
    initial_df = frame(spark, "friendships", sorted(links))
    graph = LinkStore(spark, str(tmp_path)).initialize(initial_df)
    store = SuggestionStore(spark, str(tmp_path), 3).initialize(initial_df)
    for day, (kind, changed) in enumerate(
        [("remove", initial[::2]), ("add", initial[::4])]
    ):
        rows = [
            (2 * k + day, *link, kind, at(days=day), at())
            for k, link in enumerate(changed)
        ]
        events = frame(spark, "friend_events", rows)
        graph.merge_events(events, kind)
        with tables_written("nearby-links", row_count) as writes:
            store.refresh(graph, events, kind)
        links = links | set(changed) if kind == "add" else links - set(changed)
        expected = brute_force.suggestions(brute_force.friend_sets(links), 3)
        assert rows_of(store.suggestions.read()) == expected
        assert not writes
