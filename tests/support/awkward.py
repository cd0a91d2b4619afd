"""A small synthetic dataset of edge cases that are rare in real data.

It covers hubs, chains and disconnected components, extreme and negative IDs, nulls, heavy
duplication, tied timestamps, delays exactly at each lateness limit, and malformed lines.
"""

import random
from datetime import timedelta
from itertools import combinations, pairwise

from tests.support.frames import at

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
USER_IDS = [SMALLEST, -7, -1, 0, *range(1, 45), 2**40, LARGEST - 1, LARGEST]
WELCOME, COLLECTOR = LARGEST, 7

MALFORMED_FRIEND_LINES = [
    " 1 2",
    "1\t2, 3",
    "1\t",
    "1 2, 3,",
    "1 ,2",
    "1 2,,3",
    "1 2 3",
    "1,2",
    "1 2.5",
    "1 1_000",
    "1 1e3",
    "1 x",
    "1 +",
    "1 +-2",
    "1 \N{FULLWIDTH DIGIT FOUR}",
    "1 2\N{NO-BREAK SPACE}",
    "1 2\N{LINE SEPARATOR}",
    "1 2\r",
    "1 2\n3 4",
    "\N{ZERO WIDTH NO-BREAK SPACE}1 2",
    f"1 {LARGEST + 1}",
    f"{SMALLEST - 1} 2",
]
MALFORMED_PROFILE_LINES = [
    " 1 0, 18, 0, 0",
    "1\t0, 18, 0, 0",
    "1 0, 18, 0",
    "1 0, , 0, 0",
    "1 0, 18.5, 0, 0",
    "1 0, 18, 0, 0 x",
    "1",
    f"1 0, {LARGEST + 1}, 0, 0",
]
BLANK_LINES = ["", " ", "\t \t"]

_MICROSECOND = timedelta(microseconds=1)
_LATENESS_LIMITS = [timedelta(hours=1), timedelta(hours=24), timedelta(days=7)]
_DELAYS = [
    *[timedelta(seconds=5)] * 12,
    *_LATENESS_LIMITS,
    *(limit + _MICROSECOND for limit in _LATENESS_LIMITS),
]


def build_tables(seed=0):
    rng = random.Random(seed)
    links = _friendships(rng)
    events = _friend_events(rng, links)
    requests, uploads = _calculations(rng)
    friend_lines = (
        _friend_lines(rng, USER_IDS) + MALFORMED_FRIEND_LINES + ["3 4, 4, 5"] * 15
    )
    profile_lines = _profile_lines(rng, USER_IDS) + MALFORMED_PROFILE_LINES
    return {
        "friendships": links,
        "profiles": [
            (user, *_attributes(rng)) for user in [*USER_IDS[2:], *range(100, 340, 4)]
        ],
        "friend_lines": _assign_line_numbers(rng, friend_lines),
        "profile_lines": _assign_line_numbers(rng, profile_lines),
        "calc_requests": requests,
        "upload_lines": uploads,
        "friend_events": events,
        "profile_events": _profile_events(rng),
        "shown_pairs": _shown_pairs(rng, events),
    }


def _friendships(rng):
    pairs = [(a, b) for i, a in enumerate(USER_IDS) for b in USER_IDS[i + 1 : i + 5]]
    pairs = [pair for pair in pairs if rng.random() < 0.6]
    pairs += [(COLLECTOR, friend) for friend in USER_IDS[::2]]
    pairs += [
        *pairwise([3, *range(100, 106)]),
        (200, 201),
        *combinations(range(300, 306), 2),
    ]
    links = pairs + [(b, a) for a, b in pairs]
    links += [(user, WELCOME) for user in USER_IDS] + [
        (COLLECTOR, friend) for friend in USER_IDS[:40]
    ]
    links += [tuple(rng.choices(USER_IDS, k=2)) for _ in range(30)]
    links += [(user, friend) for user in (400, 401, 402) for friend in range(10, 22)]
    links += [(403, friend) for friend in range(11, 23)] + [*pairwise(range(210, 215))]
    links += [(1, 2)] * 40 + [
        (9, 9),
        (500, 500),
        (501, None),
        (None, 502),
        (None, None),
        (1, None),
    ]
    rng.shuffle(links)
    return links


def _attributes(rng, null_values=(None,)):
    return (
        rng.choice([0, 0, 1, 1, 9, *null_values]),
        rng.choice(
            [0, 1, 20, 24, 25, 29, 30, 31, 35, 40, 60, SMALLEST, LARGEST, *null_values]
        ),
        rng.choice([0, 0, 0, 1, 2, -1, *null_values, *null_values]),
        rng.choice([0, 1, 1, 2, *null_values]),
    )


def _format_number_randomly(rng, number):
    return rng.choice(["{}", "{}", "{:+}", "{:04}"]).format(number)


def _format_line(rng, user, numbers):
    separator = rng.choice([", ", ", ", ",", " ,\t"])
    return f"{_format_number_randomly(rng, user)} {separator.join(_format_number_randomly(rng, n) for n in numbers)}"


def _friend_lines(rng, user_ids):
    lengths = [0, 1, 2, 3, 3, 4, 5, len(user_ids) // 2]
    line_users = user_ids + rng.choices(user_ids, k=3)
    lines = [
        _format_line(rng, u, rng.choices(user_ids, k=rng.choice(lengths)))
        for u in line_users
    ]
    return [*lines, str(user_ids[0]), *BLANK_LINES]


def _profile_lines(rng, user_ids):
    suffixes = ["", "", " ", ",", ", extra, 2.5"]
    line_users = user_ids[2:] + rng.choices(user_ids, k=4)
    lines = [
        _format_line(rng, u, _attributes(rng, ())) + rng.choice(suffixes)
        for u in line_users
    ]
    return lines + BLANK_LINES


def _assign_line_numbers(rng, lines):
    return list(zip(rng.sample(range(1, 10 * len(lines)), len(lines)), lines))


def _calculations(rng):
    # (calculation ID, profile file name, scoring flag, top N, file roles with malformed lines)
    cases = [
        ("plain", None, False, 1, []),
        ("scored", "p.txt", True, 3, []),
        ("007", "p.txt", True, None, []),
        ("7", None, True, 2, ["secondary"]),
        ("a/b=c %41 *", "p.txt", False, 50, ["secondary"]),
        ("", None, False, 2, []),
        ("none", "p.txt", True, 0, []),
        ("negative", None, False, -1, ["base"]),
        ("bad-base", "p.txt", True, 1, ["base", "secondary"]),
        ("bad-secondary", "", True, 1, ["secondary"]),
    ]
    requests = [("no-files", at(), "f.txt", "p.txt", True, 1)]
    uploads = [("unrequested", "base", 1, "1 2"), ("plain", "other", 1, "x")]
    for i, (calc_id, profile_file, use_scoring, top_n, malformed_roles) in enumerate(
        cases
    ):
        requests.append(
            (calc_id, at(hours=i), "f.txt", profile_file, use_scoring, top_n)
        )
        user_ids = list(range(30 if calc_id == "007" else 8))
        files = {
            "base": _friend_lines(rng, user_ids),
            "secondary": _profile_lines(rng, user_ids),
        }
        for role, lines in files.items():
            if role in malformed_roles:
                lines[rng.randrange(4)] = lines[6] = "1 2 3"
            uploads += [
                (calc_id, role, line_no, line) for line_no, line in enumerate(lines, 1)
            ]
    return requests, uploads


def _as_feed(rng, rows, delays=_DELAYS):
    """Add IDs and arrival times, then inject duplicates. Each row must end with its event time."""
    ids = rng.sample(range(-(10**6), 10**6), len(rows))
    feed = [
        (event_id, *row, row[-1] + rng.choice(delays))
        for event_id, row in zip(ids, rows)
    ]
    return feed + rng.sample(feed, len(feed) // 10) + feed[:1] * 20


def _random_timestamp(rng):
    return at(days=rng.randrange(12), hours=rng.choice([0, 6, 7, 23]))


def _friend_events(rng, links):
    event_types = [*["add"] * 8, *["remove"] * 4, None, "", "ADD", "remove ", "block"]
    pairs = rng.sample(links, 60) + [(1, 2), (2, 1), (5, 5), (None, 5), (5, None)] * 3
    pairs += [tuple(rng.choices([*USER_IDS, 900], k=2)) for _ in range(120)] + [
        (4, 40)
    ] * 30
    random_events = [
        (*pair, rng.choice(event_types), _random_timestamp(rng)) for pair in pairs
    ]
    gap = timedelta(minutes=10)
    session_events = [(11, 600 + i, "add", at(days=3) + i * gap) for i in range(15)]
    session_events += [
        (12, 600 + i, "add", at(days=4) + i * gap + (i > 7) * _MICROSECOND)
        for i in range(16)
    ]
    session_events += [
        (13, 600 + i % 14, "add", at(days=5, seconds=i)) for i in range(20)
    ]
    session_events += [
        (14, 600 + i % 25, "add", at(days=8, seconds=i // 2)) for i in range(30)
    ]
    future_events = [(15, 16, "add", at(days=400))]
    return (
        _as_feed(rng, random_events)
        + _as_feed(rng, session_events, [timedelta(0), timedelta(hours=24)])
        + _as_feed(rng, future_events, [timedelta(days=-400)])
    )


def _profile_events(rng):
    event_types = [*["upsert"] * 7, *["delete"] * 3, None, "UPSERT"]
    versions = [_attributes(rng) for _ in range(4)] + [(None,) * 4]
    users = rng.choices([*USER_IDS, 900, 901, None], k=90) + [4] * 50
    rows = [
        (u, rng.choice(event_types), *rng.choice(versions), _random_timestamp(rng))
        for u in users
    ]
    return _as_feed(rng, rows)


def _shown_pairs(rng, events):
    lead_times = [
        timedelta(0),
        -_MICROSECOND,
        timedelta(hours=3),
        _LATENESS_LIMITS[1],
        _LATENESS_LIMITS[1] + _MICROSECOND,
    ]
    impressions = [
        (e[1], e[2], e[4] - rng.choice(lead_times)) for e in rng.sample(events, 120)
    ]
    impressions += [
        (*rng.choices([*USER_IDS, None], k=2), _random_timestamp(rng))
        for _ in range(250)
    ]
    impressions += [(user, WELCOME, _random_timestamp(rng)) for user in USER_IDS]
    impressions += [(COLLECTOR, user, _random_timestamp(rng)) for user in USER_IDS]
    rows = [
        (
            user,
            candidate,
            rng.choice([1, 5, None]),
            rng.choice([True, False, None]),
            shown_at,
        )
        for user, candidate, shown_at in impressions
    ]
    return _as_feed(rng, rows)
