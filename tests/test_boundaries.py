"""Tests for events on exact time boundaries or with tied timestamps, using hand-computed results."""

from tests.support.frames import at, checks_query


@checks_query("stream_add_bursts", "boundaries")
def test_gap_of_exactly_ten_minutes_does_not_close_session(rows):
    assert rows == [(1, at(), at(minutes=140), 15, 15)]


@checks_query("stream_friend_activity", "boundaries")
def test_hourly_window_includes_start_and_events_exactly_one_hour_late(rows):
    boundary_rows = [row for row in rows if at(days=2) < row[0] < at(days=4)]
    assert boundary_rows == [(at(days=3, hours=-1), 1, 0, 1), (at(days=3), 1, 0, 1)]
    assert rows[-1] == (at(days=22), 1, 2, 2)


@checks_query("stream_trending_accounts", "boundaries")
def test_sliding_window_includes_start_and_adds_exactly_one_day_late(rows):
    def get_window_rows(start):
        return [row[1:] for row in rows if row[0] == start]

    assert get_window_rows(at(days=2)) == [(19, 1, 1)]
    assert get_window_rows(at(days=2, hours=6)) == [(19, 1, 2), (20, 2, 1), (21, 1, 3)]
    assert get_window_rows(at(days=3)) == [(20, 2, 1), (21, 1, 2)]


@checks_query("stream_suggestion_conversions", "boundaries")
def test_one_day_conversion_window_includes_both_endpoints(rows):
    assert len(rows) == 12
    conversion_days = {2: 11, 3: 11, 5: 11, 7: 21, 8: 21, 9: 22}
    assert {row[0]: row[4] for row in rows if row[4]} == {
        n: at(days=d) for n, d in conversion_days.items()
    }


@checks_query("profile_history", "boundaries")
def test_only_last_event_per_timestamp_creates_version(rows):
    assert rows == [
        (50, 1, 0, 30, 1, 0, None, None),
        (52, 1, 0, 35, 2, 0, None, at(days=21)),
        (52, 2, 0, 40, 2, 0, at(days=21), at(days=22)),
        (52, 3, 0, 41, 2, 0, at(days=22), at(days=24)),
    ]


@checks_query("stream_profile_upserts", "boundaries")
def test_out_of_order_upsert_does_not_restore_deleted_profile(rows):
    assert rows == [(50, 0, 30, 1, 0, None)]


@checks_query("score_pairs_as_of", "boundaries")
def test_profile_update_applies_at_event_time_for_age_gaps_of_five_ten_and_eleven_years(
    rows,
):
    assert [row[3] for row in rows[6:]] == [0.5, 0.5, 0.1, 0.1, 0.1, 0.1]


@checks_query("audit_shown_suggestions", "boundaries")
def test_events_apply_at_their_timestamp_and_dismissals_strictly_after(rows):
    assert [row[4:] for row in rows[6:]] == [
        (1, "fit"),
        (1, "already_friend"),
        (0, "no_mutual_friend"),
        (0, "dismissed_before"),
        (0, "closed"),
        (0, "self"),
    ]
