"""Tests comparing exact reports with pure Python to catch mistakes shared with the reference SQL."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import pytest

from tests.support import brute_force
from tests.support.frames import in_order, checks_query


@pytest.fixture
def friends(stored):
    return brute_force.friend_sets(stored("friendships"))


@pytest.fixture
def edges(friends):
    return {
        (user, friend) for user, neighbors in friends.items() for friend in neighbors
    }


@pytest.fixture
def profiles(stored):
    return brute_force.Profiles(stored("profiles"))


@pytest.fixture
def events(stored):
    filtered = (
        row
        for row in stored("friend_events")
        if None not in row[1:3] and row[1] != row[2]
    )
    valid_events = {row for row in filtered if row[3] in ("add", "remove")}
    return sorted(valid_events, key=lambda row: (row[4], row[0]))


@pytest.fixture
def orders(friends, stored):
    """Return each user's ordered candidates for the documented and as-coded ranking modes."""
    counts = Counter(stored("friendships"))
    rankings = {"documented": {}, "as_coded": {}}
    for user, neighbors in friends.items():
        if candidates := [
            candidate for candidate, _ in brute_force.candidates(friends, user)
        ]:
            sums = {
                c: sum(v * counts[user, v] * counts[v, c] for v in neighbors)
                for c in candidates
            }
            rankings["documented"][user] = candidates
            rankings["as_coded"][user] = sorted(
                sorted(sums), key=sums.get, reverse=True
            )
    return rankings


def ratio(numerator, denominator):
    return numerator / denominator if denominator and numerator is not None else None


def assert_rows(rows, expected):
    def approx_if_float(value):
        return pytest.approx(value, abs=1e-12) if isinstance(value, float) else value

    assert rows == [tuple(map(approx_if_float, row)) for row in in_order(expected)]


@checks_query("graph_quality_report", "awkward")
def test_graph_quality(rows, stored, friends, edges, profiles):
    links = stored("friendships")
    users = set().union(*edges)
    nulls = sum(None in link for link in links)
    loops = sum(None is not a == b for a, b in links)
    link_counts = nulls, loops, len(edges), len(links) - nulls - loops - len(edges)
    one_way = sum((b, a) not in edges for a, b in edges)
    user_groups = (
        users,
        users - friends.keys(),
        users - profiles.keys(),
        profiles.keys() - users,
    )
    assert rows == [(len(links), *link_counts, one_way, *map(len, user_groups))]


@checks_query("user_degrees_and_path_load", "awkward")
def test_degrees_and_path_load(rows, edges):
    paths = [(a, b) for a, b in edges for via, _ in edges if via == b]

    def build_row(user):
        out_ids = {b for a, b in edges if a == user}
        in_ids = {a for a, b in edges if b == user}
        n_from, n_via = (
            sum(path[position] == user for path in paths) for position in (0, 1)
        )
        return (
            user,
            len(out_ids),
            len(in_ids),
            len(out_ids & in_ids),
            n_via,
            n_from,
            n_via / len(paths),
        )

    assert_rows(rows, map(build_row, set().union(*edges)))


@checks_query("rule_homophily", "awkward")
def test_homophily(rows, edges, profiles):
    def summarize(pairs, rule):
        matches = [
            brute_force.evaluate_rules(profiles[a], profiles[b])[rule] for a, b in pairs
        ]
        non_null_count = len(matches) - matches.count(None)
        return (
            non_null_count,
            matches.count(True),
            ratio(matches.count(True), non_null_count),
        )

    def build_row(rule, name):
        observed = summarize(edges, rule)
        baseline = summarize(combinations(profiles, 2), rule)[2]
        return name, *observed, baseline, ratio(observed[2], baseline)

    assert_rows(rows, map(build_row, range(4), brute_force.Profile._fields))


@checks_query("recommendation_coverage", "awkward")
def test_coverage(rows, friends, profiles):
    bands = ["under_25", "25_to_39", "40_to_59", "60_plus"]
    sizes_by_group = defaultdict(list)
    for user, (_, age, city, _) in profiles.items():
        band = (
            "unknown"
            if age is None
            else bands[sum(age >= min_age for min_age in (25, 40, 60))]
        )
        for group in product(
            ["all", "unknown" if city is None else str(city)], ["all", band]
        ):
            sizes_by_group[group].append(
                min(len(brute_force.candidates(friends, user)), 10)
            )

    def build_row(group, sizes):
        return (
            *group,
            len(sizes),
            sizes.count(0),
            sizes.count(10),
            sum(sizes) / len(sizes),
        )

    assert_rows(rows, map(build_row, sizes_by_group, sizes_by_group.values()))


@checks_query("candidate_exposure", "awkward")
def test_exposure(rows, friends):
    top_n = brute_force.suggestions(friends, 10)
    shown, first = (Counter(row[1] for row in top_n if row[3] <= n) for n in (10, 1))
    candidates = sorted(sorted(shown), key=shown.get, reverse=True)
    totals = enumerate(zip(candidates, accumulate(map(shown.get, candidates))), 1)
    assert_rows(
        rows,
        [(c, shown[c], first[c], n, cumsum / len(top_n)) for n, (c, cumsum) in totals],
    )


@checks_query("ranking_readings_diff", "awkward")
def test_readings_diff(rows, orders):
    rankings = (
        (user, doc, orders["as_coded"][user])
        for user, doc in orders["documented"].items()
    )
    assert rows == sorted(
        (
            user,
            len(doc),
            doc[0],
            coded[0],
            len({*doc[:10]} & {*coded[:10]}),
            doc[:10] == coded[:10],
        )
        for user, doc, coded in rankings
    )


@checks_query("backtest_recommendations", "awkward")
def test_backtest(rows, orders, events, edges):
    new_edges = {row[1:3] for row in events if row[3] == "add"} - edges

    def build_row(mode, n):
        shown = {
            (user, c)
            for user, candidates in orders[mode].items()
            for c in candidates[:n]
        }
        hits = len(shown & new_edges)
        return (
            mode,
            n,
            len(shown),
            hits,
            ratio(hits, len(shown)),
            ratio(hits, len(new_edges)),
        )

    assert_rows(rows, [build_row(mode, n) for mode in orders for n in range(1, 11)])


@checks_query("closure_rate_by_mutual_count", "awkward")
def test_closure_rate(rows, friends, events):
    added = {row[1:3] for row in events if row[3] == "add"}
    outcomes = defaultdict(list)
    for user, candidate, count, _ in brute_force.suggestions(friends, None):
        outcomes[count].append((user, candidate) in added)
    assert_rows(
        rows,
        [
            (n, len(hits), sum(hits), sum(hits) / len(hits))
            for n, hits in outcomes.items()
        ],
    )


@checks_query("probability_calibration", "awkward")
def test_calibration(rows, stored, profiles):
    scores = {True: [], False: []}
    for _, user, candidate, _, accepted, *_ in set(stored("shown_pairs")):
        if None not in (user, candidate, accepted):
            scores[accepted].append(
                brute_force.score_tenths(profiles[user], profiles[candidate])
            )

    def build_row(tenths):
        positives, negatives = (group.count(tenths) for group in scores.values())
        rates = (
            ratio(sum(score >= tenths for score in group), len(group))
            for group in scores.values()
        )
        return (
            tenths,
            positives + negatives,
            positives,
            positives / (positives + negatives),
            *rates,
        )

    assert_rows(rows, map(build_row, {*scores[True], *scores[False]}))


@checks_query("daily_graph_growth", "awkward")
def test_daily_growth(rows, edges, events):
    changes, totals = defaultdict(Counter), {}
    for _, user, friend, kind, event_time, _ in events:
        previous_count = len(edges)
        (edges.add if kind == "add" else edges.discard)((user, friend))
        changes[event_time.date()][len(edges) - previous_count] += 1
        totals[event_time.date()] = len(edges)
    assert rows == [
        (day, counts[1], counts[-1], counts[0], totals[day])
        for day, counts in changes.items()
    ]
