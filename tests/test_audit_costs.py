"""Tests that one link with a skewed timeline does not cause all other links to be sliced."""

from mutuals.operators.audit import audit_impressions
from tests.support.frames import at, frame, rows_of
from tests.support.spies import row_count, tables_written


def test_only_oversized_timelines_are_written_and_sliced(spark, tiny_slices):
    users = range(10, 30)
    links = [
        (1, 2),
        (1, 2),
        *((user, 1) for user in users),
        *((k, -k) for k in range(100, 1_100)),
    ]
    impressions = [(user, user, 2, 1, None, at(hours=user), at()) for user in users]
    events = [(1, 1, 2, "remove", at(hours=20), at()), (2, 10, 1, "remove", at(), at())]
    with tables_written("slices", row_count) as sliced_row_counts:
        verdicts_df = audit_impressions(
            frame(spark, "shown_pairs", impressions),
            frame(spark, "friendships", links),
            frame(spark, "friend_events", events),
            frame(spark, "profile_events", []),
        )
    assert rows_of(verdicts_df.select("user_id", "mutual_count", "verdict")) == [
        (user, 1, "fit") if 10 < user < 20 else (user, 0, "no_mutual_friend")
        for user in users
    ]
    assert sliced_row_counts == [23, 20]
