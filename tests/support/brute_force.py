"""Brute-force reference implementations of the graph algorithms, using sets and dictionaries."""

from collections import Counter, defaultdict, namedtuple
from itertools import combinations

import numpy as np

Profile = namedtuple("Profile", "gender age city education", defaults=[None] * 4)


class Profiles(dict):
    """Profiles keyed by user ID. Missing users get an all-null profile."""

    def __init__(self, rows):
        super().__init__((user, Profile(*attributes)) for user, *attributes in rows)

    def __missing__(self, user):
        return Profile()


def evaluate_rules(left, right):
    """Evaluate each attribute's match rule for two profiles, giving None if either value is null."""
    rules = (
        int.__eq__,
        lambda a, b: abs(a - b) < 5,
        int.__eq__,
        lambda a, b: a == b == 1,
    )
    return [
        None if None in pair else rule(*pair) for rule, *pair in zip(rules, left, right)
    ]


def score_tenths(left, right):
    gender_match, age_match, city_match, _ = evaluate_rules(left, right)
    total = (3 if gender_match else 1) + (5 if city_match else 0)
    if age_match is not None:
        total += 4 if age_match else 2 if abs(left.age - right.age) <= 10 else -2
    total += (0, 1, 3)[(left.education, right.education).count(1)]
    return min(max(total, 0), 10)


def friend_sets(links):
    friends = defaultdict(set)
    for user, friend in links:
        if None not in (user, friend) and user != friend:
            friends[user].add(friend)
    return dict(friends)


def neighbour_sets(links):
    return friend_sets([*links, *((friend, user) for user, friend in links)])


def two_way_sets(links):
    return friend_sets(set(links) & {(friend, user) for user, friend in links})


def candidates(friends, user):
    """Return the user's friends of friends with their mutual friend counts, highest first."""
    mutual_counts = Counter(
        c for friend in friends.get(user, ()) for c in friends.get(friend, ())
    )
    non_friends = [
        (c, count)
        for c, count in mutual_counts.items()
        if c != user and c not in friends[user]
    ]
    return sorted(non_friends, key=lambda entry: (-entry[1], entry[0]))


def suggestions(friends, n):
    return sorted(
        (user, candidate, count, rank)
        for user in friends
        for rank, (candidate, count) in enumerate(candidates(friends, user)[:n], 1)
    )


def hop_distances(friends, sources):
    hops, frontier, distance = {}, set(sources), 0
    while frontier:
        hops.update(dict.fromkeys(frontier, distance))
        frontier, distance = {
            f for u in frontier for f in friends.get(u, ())
        } - hops.keys(), distance + 1
    return hops


def components(nodes, neighbours):
    """Map each node to the minimum node ID and the size of its connected component."""
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            component = hop_distances(neighbours, [node])
            component_by_node.update(
                dict.fromkeys(component, (min(component), len(component)))
            )
    return component_by_node


def friend_circles(friends):
    return sorted(
        (user, friend, *circle)
        for user, friend_ids in friends.items()
        for friend, circle in components(
            friend_ids, {f: friends[f] & friend_ids for f in friend_ids}
        ).items()
    )


def core_numbers(friends):
    remaining_degrees = {user: len(friend_ids) for user, friend_ids in friends.items()}
    cores = {}
    while remaining_degrees:
        k = min(remaining_degrees.values())
        queue = [user for user, degree in remaining_degrees.items() if degree == k]
        for user in queue:
            cores[user] = k
            del remaining_degrees[user]
            for friend in friends[user] & remaining_degrees.keys():
                remaining_degrees[friend] -= 1
                if remaining_degrees[friend] == k:
                    queue.append(friend)
    return sorted((user, len(friends[user]), core) for user, core in cores.items())


def degrees_of_separation(friends):
    hops = hop_distances(
        friends, [min(friends, key=lambda user: (-len(friends[user]), user))]
    )

    def find_predecessor(user):
        return min(
            (f for f in friends[user] if f in hops and hops[f] < hops[user]),
            default=None,
        )

    return sorted((user, hops.get(user), find_predecessor(user)) for user in friends)


def commonest(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def inferred_cities(friends, known_cities):
    cities = dict(known_cities)
    hops = hop_distances(friends, known_cities)
    for user in sorted(hops.keys() - known_cities.keys(), key=hops.get):
        cities[user] = commonest(
            cities[f] for f in friends[user] if hops[f] < hops[user]
        )
    users_without_city = friends.keys() - known_cities.keys()
    return sorted(
        (user, cities.get(user), hops.get(user)) for user in users_without_city
    )


def propagated_labels(friends, iterations):
    labels = {user: user for user in friends}
    for _ in range(iterations):
        labels = {
            u: commonest(labels[node] for node in [u, *friends[u]]) for u in friends
        }
    return labels


def allocate_suggestions(shortlists, max_per_user, max_per_candidate):
    user_counts = Counter()
    candidate_counts = Counter()
    allocations = []
    for user, candidate, count, _ in sorted(
        shortlists, key=lambda row: (-row[2], row[0], row[1])
    ):
        if (
            user_counts[user] < max_per_user
            and candidate_counts[candidate] < max_per_candidate
        ):
            user_counts[user] += 1
            candidate_counts[candidate] += 1
            allocations.append((user, candidate, count, user_counts[user]))
    return sorted(allocations)


def similar_lists(friends, threshold_tenths=7):
    users = sorted(user for user in friends if len(friends[user]) >= 10)
    sizes = (
        (a, b, len(friends[a] & friends[b]), len(friends[a] | friends[b]))
        for a, b in combinations(users, 2)
    )
    return [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in sizes
        if 10 * overlap >= threshold_tenths * union
    ]


def expected_walk_visits(friends, damping=0.85):
    """Return each user's matrix index and the expected random-walk visits from each node to each node."""
    node_index = {
        user: i for i, user in enumerate(sorted(set(friends).union(*friends.values())))
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for user, friend_ids in friends.items():
        transitions[node_index[user], [node_index[friend] for friend in friend_ids]] = (
            damping / len(friend_ids)
        )
    return node_index, np.linalg.inv(np.eye(len(node_index)) - transitions)


def area_under_roc(positives, negatives):
    sorted_negatives = np.sort(negatives)
    rank_sums = sum(
        np.searchsorted(sorted_negatives, positives, side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(sorted_negatives)


def assert_ranked(rows, n):
    """Assert that (user, candidate, score, rank) rows rank up to ``n`` distinct candidates per user by score."""
    entries_by_user = defaultdict(list)
    for user, candidate, score, rank, *_ in rows:
        entries_by_user[user].append((-score, candidate, rank))
    for entries in entries_by_user.values():
        assert [rank for *_, rank in sorted(entries)] == list(
            range(1, len(entries) + 1)
        )
        assert len({candidate for _, candidate, _ in entries}) == len(entries) <= n
