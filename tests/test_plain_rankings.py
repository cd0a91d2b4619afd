"""Tests comparing rankings with pure Python to catch mistakes shared with the reference SQL."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.support import brute_force
from tests.support.frames import checks_query


@pytest.fixture
def friends(stored):
    return brute_force.friend_sets(stored("friendships"))


@pytest.fixture
def profiles(stored):
    return brute_force.Profiles(stored("profiles"))


def ranked(entries_by_user, n=10):
    """Return each user's top n ranked rows from their (sort key, candidate, *values) entries."""
    return sorted(
        (user, *values, rank)
        for user, entries in entries_by_user.items()
        for rank, (_, *values) in enumerate(sorted(entries)[:n], 1)
    )


def brute_force_ranking(friends, scorer, n=10):
    def score_candidates(user):
        return filter(
            None,
            (scorer(user, *item) for item in brute_force.candidates(friends, user)),
        )

    return ranked({user: score_candidates(user) for user in friends}, n)


def between(friends, user, candidate):
    return sorted(
        via for via in friends.get(user, ()) if candidate in friends.get(via, ())
    )


def followers(friends, target):
    return {user for user, neighbors in friends.items() if target in neighbors}


@checks_query("recommend_jaccard", "awkward")
def test_jaccard(rows, friends):
    def score(user, candidate, count):
        jaccard = Fraction(count, len(friends[user] | followers(friends, candidate)))
        return (-jaccard, -count), candidate, count, float(jaccard)

    assert rows == brute_force_ranking(friends, score)


@checks_query("recommend_adamic_adar", "awkward")
def test_adamic_adar(rows, friends):
    def score(user, candidate, count):
        degrees = (len(friends[via]) for via in between(friends, user, candidate))
        millionths = sum(round(1e6 / math.log(1 + degree)) for degree in degrees)
        return -millionths, candidate, count, millionths / 1e6

    assert rows == brute_force_ranking(friends, score)


@checks_query("recommend_by_probability", "awkward")
def test_by_probability(rows, friends, profiles):
    def score(user, candidate, count):
        tenths = brute_force.score_tenths(profiles[user], profiles[candidate])
        return (-tenths, -count), candidate, count, tenths / 10

    assert rows == brute_force_ranking(friends, score)


@checks_query("recommend_explained", "awkward")
def test_explained(rows, friends, profiles):
    def score(user, candidate, count):
        gender, age, city, education = brute_force.evaluate_rules(
            profiles[user], profiles[candidate]
        )
        flags = map(bool, (gender, city, age, education))
        return -count, candidate, count, between(friends, user, candidate), *flags

    assert rows == [
        (*row[:3], row[-1], *row[3:-1])
        for row in brute_force_ranking(friends, score, 3)
    ]


@checks_query("recommend_two_way", "awkward")
def test_two_way(rows, friends, stored):
    def score(user, candidate, count):
        return candidate not in friends[user] and (-count, candidate, count)

    assert rows == brute_force_ranking(
        brute_force.two_way_sets(stored("friendships")), score
    )


@checks_query("recommend_same_city", "awkward")
def test_same_city(rows, friends, profiles):
    def score(user, candidate, count):
        city = profiles[user].city
        return None is not city == profiles[candidate].city and (
            -count,
            candidate,
            city,
            count,
        )

    assert rows == brute_force_ranking(friends, score)


@checks_query("recommend_without_rejected", "awkward")
def test_without_rejected(rows, friends, stored):
    dismissed = {row[1:3] for row in stored("shown_pairs") if row[4] is False}
    unfriended = {
        frozenset(row[1:3]) for row in stored("friend_events") if row[3] == "remove"
    }

    def score(user, candidate, count):
        is_rejected = (user, candidate) in dismissed or {user, candidate} in unfriended
        return not is_rejected and (-count, candidate, count)

    assert rows == brute_force_ranking(friends, score)


@checks_query("recommend_follow_back", "awkward")
def test_follow_back(rows, friends):
    def score_candidates(user):
        for follower in followers(friends, user) - friends.get(user, set()):
            count = len(between(friends, user, follower))
            yield -count, follower, count

    assert rows == ranked(
        {user: score_candidates(user) for user in set().union(*friends.values())}
    )


@checks_query("recommend_cold_start", "awkward")
def test_cold_start(rows, friends, profiles):
    popularity = Counter(
        friend for neighbors in friends.values() for friend in neighbors
    )

    def score_candidates(user):
        for candidate in popularity.keys() - {user, *friends.get(user, ())}:
            if profiles[user].city in (None, profiles[candidate].city):
                yield -popularity[candidate], candidate, popularity[candidate]

    cold_start_users = [
        user for user in profiles if not brute_force.candidates(friends, user)
    ]
    assert rows == ranked({user: score_candidates(user) for user in cold_start_users})


@checks_query("recommend_three_hop_fill", "awkward")
def test_three_hop_fill(rows, friends):
    def score_candidates(user):
        hops = brute_force.hop_distances(friends, [user])
        paths = Counter()
        two_hop_candidates = brute_force.candidates(friends, user)
        for candidate, count in (
            two_hop_candidates if len(two_hop_candidates) < 10 else []
        ):
            paths.update(
                {node: count for node in friends.get(candidate, ()) if hops[node] == 3}
            )
            paths[candidate] = count
        return [
            ((hops[node], -count), node, hops[node], count)
            for node, count in paths.items()
        ]

    assert rows == ranked({user: score_candidates(user) for user in friends})


@checks_query("reciprocal_suggestions", "awkward")
def test_reciprocal(rows, friends):
    top = {
        (a, b): (rank, count)
        for a, b, count, rank in brute_force.suggestions(friends, 10)
    }
    assert rows == [
        (a, b, *top[a, b], *top[b, a]) for a, b in top if a < b and (b, a) in top
    ]
