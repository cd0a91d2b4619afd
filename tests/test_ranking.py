"""Tests for candidate selection and ranking."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mutuals import Reading, recommend
from tests.support import brute_force
from tests.support.awkward import LARGEST
from tests.support.frames import frame, links_frame, rows_of

SIX_FRIENDS = {
    1: [2, 6, 9, 10],
    2: [1, 10],
    6: [1, 9],
    9: [1, 6, 11],
    10: [1, 2],
    11: [9],
}


def suggestions_by_user(suggestions):
    candidates_by_user = {}
    for user, _, candidate in rows_of(
        suggestions.select("user_id", "rank", "candidate_id")
    ):
        candidates_by_user.setdefault(user, []).append(candidate)
    return candidates_by_user


@pytest.mark.parametrize(
    "reading, for_user_6",
    [(Reading.DOCUMENTED, [2, 10, 11]), (Reading.AS_CODED, [11, 2, 10])],
)
def test_returns_all_candidates_in_rank_order(spark, reading, for_user_6):
    ranked = recommend(links_frame(spark, SIX_FRIENDS), None, reading)
    expected = {1: [11], 2: [6, 9], 6: for_user_6, 9: [2, 10], 10: [6, 9], 11: [1, 6]}
    assert suggestions_by_user(ranked) == expected


@pytest.mark.parametrize("n, pairs", [(-1, 0), (0, 0), (1, 6), (2, 11), (5000, 12)])
def test_n_limits_suggestions_per_user(spark, n, pairs):
    assert recommend(links_frame(spark, SIX_FRIENDS), n).count() == pairs


def test_large_id_outweighs_two_mutual_friends_only_in_legacy_mode(spark):
    links = links_frame(spark, {1: [2, 3, 100], 2: [7], 3: [7], 100: [8]})
    assert rows_of(recommend(links)) == [(1, 7, 2, 1)]
    assert rows_of(recommend(links, reading="as_coded")) == [(1, 8, 1, 100, 1)]


def test_links_are_directed_and_self_loops_add_no_candidates(spark):
    assert suggestions_by_user(
        recommend(links_frame(spark, {1: [1, 3], 2: [3], 3: [1]}), None)
    ) == {2: [1]}


def test_duplicate_links_multiply_legacy_sum_without_overflow(spark):
    links = links_frame(spark, {1: [LARGEST] * 2, LARGEST: [3] * 3})
    assert rows_of(recommend(links, reading="as_coded")) == [(1, 3, 1, 6 * LARGEST, 1)]


def test_int_ids_are_cast_to_bigint(spark):
    links = frame(spark, "user_id INT, friend_id INT", [(1, 2), (2, 3)])
    assert [dtype for _, dtype in recommend(links).dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "int",
    ]


def test_rejects_unknown_ranking_mode(spark):
    with pytest.raises(ValueError):
        recommend(links_frame(spark, SIX_FRIENDS), reading="other")


PERSON = st.one_of(st.none(), st.integers(-2, 7), st.integers(-2, 7), st.integers(0, 3))
NETWORKS = st.lists(
    st.lists(st.tuples(PERSON, PERSON), min_size=10, max_size=40), min_size=8
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(networks=NETWORKS, n=st.sampled_from([1, 2, 3, None]))
def test_scoped_networks_each_match_brute_force(spark, networks, n):
    rows = [
        (network_id, *link)
        for network_id, links in enumerate(networks)
        for link in links
    ]
    links = frame(spark, "network INT, user_id BIGINT, friend_id BIGINT", rows)
    assert rows_of(recommend(links, n, scope=["network"])) == [
        (network_id, *suggestion)
        for network_id, links in enumerate(networks)
        for suggestion in brute_force.suggestions(brute_force.friend_sets(links), n)
    ]
