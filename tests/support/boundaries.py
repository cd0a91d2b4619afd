"""A synthetic dataset with events exactly on, and one microsecond past, each time boundary."""

from datetime import timedelta

from mutuals.sources.dataset import SCHEMAS
from tests.support.frames import at

MICROSECOND = timedelta(microseconds=1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def tables():
    return {
        **dict.fromkeys(SCHEMAS, []),
        "friendships": [(50, 51), (51, 52)],
        "profiles": [(50, 0, 30, 1, 0), (52, 0, 35, 2, 0)],
        "friend_events": _as_feed(_friend_events()),
        "profile_events": _as_feed(_profile_events()),
        "shown_pairs": _as_feed(_showings()),
    }


def _as_feed(rows):
    """Add IDs and arrival times. Each row must end with its event time and an optional delay."""
    rows_with_delay = (
        row if isinstance(row[-1], timedelta) else (*row, timedelta()) for row in rows
    )
    return [
        (event_id, *row, row[-1] + delay)
        for event_id, (*row, delay) in enumerate(rows_with_delay, 1)
    ]


def _friend_events():
    single_session = [(1, 100 + n, "add", at(minutes=10 * n)) for n in range(15)]
    split_session = [
        (2, 100 + n, "add", at(minutes=10 * n) + MICROSECOND * (n > 6))
        for n in range(15)
    ]
    return [
        *single_session,
        *split_session,
        (10, 20, "add", at(days=3), HOUR),
        (11, 20, "add", at(days=3), HOUR + MICROSECOND),
        (12, 21, "add", at(days=3), DAY),
        (13, 21, "add", at(days=3), DAY + MICROSECOND),
        (14, 19, "add", at(days=3) - MICROSECOND),
        (30, 31, "add", at(days=11)),
        (32, 33, "add", at(days=11), 7 * DAY),
        (34, 35, "add", at(days=11), 7 * DAY + MICROSECOND),
        (50, 52, "add", at(days=21)),
        (50, 52, "add", at(days=22)),
        (50, 52, "remove", at(days=22)),
        (51, 52, "remove", at(days=22)),
    ]


def _profile_events():
    return [
        (52, "upsert", 0, 40, 2, 0, at(days=21), 5 * DAY),
        (52, "delete", None, None, None, None, at(days=22)),
        (52, "upsert", 0, 41, 2, 0, at(days=22)),
        (52, "upsert", 0, 41, 2, 0, at(days=23)),
        (52, "delete", None, None, None, None, at(days=24)),
    ]


def _showings():
    return [
        (30, 31, 1, None, at(days=10) - MICROSECOND),
        (30, 31, 1, None, at(days=10)),
        (30, 31, 1, None, at(days=11)),
        (30, 31, 1, None, at(days=11) + MICROSECOND),
        (32, 33, 1, None, at(days=11)),
        (34, 35, 1, None, at(days=11)),
        (50, 52, 1, None, at(days=21) - MICROSECOND),
        (50, 52, 1, None, at(days=21)),
        (50, 52, 1, False, at(days=22)),
        (50, 52, 1, None, at(days=22) + MICROSECOND),
        (50, 52, 1, None, at(days=24)),
        (52, 52, 1, None, at(days=24)),
    ]
