"""Stateful batch jobs are idempotent and tolerate out-of-order events and interrupted runs."""

import pytest

from mutuals import CalculationStore, MalformedLineError, recommend
from mutuals.jobs.erasure import erase_accounts
from mutuals.jobs.files import export_files, recommend_from_files
from mutuals.jobs.link_store import LinkStore
from mutuals.jobs.profile_store import ProfileStore
from mutuals.jobs.suggestion_store import SuggestionStore
from mutuals.sources.text import read_lines
from tests.support import awkward, brute_force
from tests.support.frames import at, frame, links_frame, rows_of
from tests.support.stops import Stopped, stops_before_writing

TABLES = awkward.build_tables()


def make_event_df(spark, event_id, kind, hour):
    return frame(
        spark, "friend_events", [(event_id, 1, 2, kind, at(hours=hour), at(days=1))]
    )


def test_stale_add_does_not_restore_link_removed_by_event(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path)).initialize(
        links_frame(spark, {1: [2], 2: [1]})
    )
    store.merge_events(make_event_df(spark, 1, "remove", hour=5), "first")
    store.merge_events(make_event_df(spark, 2, "add", hour=4), "second")
    assert rows_of(store.edges()) == [(2, 1, None)]


def test_stale_add_does_not_restore_link_removed_by_file(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path))
    add_df = make_event_df(spark, 1, "add", hour=10)
    store.merge_events(add_df, "first")
    store.merge_friend_file(frame(spark, "friend_lines", [(1, "1")]))
    store.merge_events(make_event_df(spark, 2, "add", hour=4).union(add_df), "late")
    assert rows_of(store.edges()) == []
    store.merge_events(make_event_df(spark, 3, "add", hour=11), "newer")
    assert rows_of(store.edges()) == [(1, 2, at(hours=11))]


def test_stale_upsert_does_not_overwrite_profile_from_file(spark, tmp_path):
    upserts = [
        (n, 1, "upsert", 0, 20 + n, 0, 0, at(hours=n), at(days=1)) for n in (10, 4)
    ]
    store = ProfileStore(spark, str(tmp_path))
    store.merge_events(frame(spark, "profile_events", upserts[:1]), "first")
    store.upsert_profile_file(frame(spark, "profile_lines", [(1, "1 0, 40, 0, 0")]))
    store.merge_events(frame(spark, "profile_events", upserts), "late")
    assert rows_of(store.profiles()) == [(1, 0, 40, 0, 0, None)]


def test_retried_load_quarantines_invalid_events_once(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path))
    events = make_event_df(spark, 1, "add", hour=1).union(
        make_event_df(spark, 2, "block", hour=2)
    )
    with stops_before_writing(store.states), pytest.raises(Stopped):
        store.merge_events(events, "only")
    for _ in range(2):
        store.merge_events(events, "only")
    assert rows_of(store.edges()) == [(1, 2, at(hours=1))]
    assert rows_of(store.unusable_events.read().select("kind")) == [("block",)]


def test_friend_file_merge_is_idempotent(spark, tmp_path):
    links = links_frame(spark, {1: [2, 3], 2: [1], 3: [1]})
    store = LinkStore(spark, str(tmp_path)).initialize(links)
    lines = frame(
        spark, "friend_lines", [(1, "1 3, 1"), (2, "01 4"), (3, "2"), (4, "3 x")]
    )
    with pytest.raises(MalformedLineError):
        store.merge_friend_file(lines, strict=True)
    assert [row[2] for row in rows_of(store.merge_friend_file(lines))] == (
        ["removed", "kept", "added", "removed", "kept"]
    )
    rerun_df = store.merge_friend_file(lines)
    assert rows_of(rerun_df) == [(1, 3, "kept"), (1, 4, "kept"), (3, 1, "kept")]
    assert rows_of(store.edges()) == [(1, 3, None), (1, 4, None), (3, 1, None)]
    assert rows_of(store.rejected_lines.read()) == [("3 x",)]


def test_profile_file_upsert_is_idempotent(spark, tmp_path):
    profiles = frame(spark, "profiles", TABLES["profiles"])
    store = ProfileStore(spark, str(tmp_path)).initialize(profiles)
    lines = frame(spark, "profile_lines", TABLES["profile_lines"])
    first_rows = [row[:5] for row in rows_of(store.upsert_profile_file(lines))]
    assert rows_of(store.upsert_profile_file(lines)) == [
        (*row, "unchanged") for row in first_rows
    ]
    assert rows_of(store.profiles().drop("updated_at")) == first_rows


def test_retried_refresh_matches_full_recompute(spark, tmp_path):
    old = TABLES["friendships"]
    new = [link for link in old if link[0] != 201] + [(104, 300)]
    store = SuggestionStore(spark, str(tmp_path), 3).initialize(
        frame(spark, "friendships", old)
    )
    arguments = frame(spark, "friendships", new), frame(
        spark, "user_id BIGINT", [(104,), (201,)]
    )
    with stops_before_writing(store.suggestions), pytest.raises(Stopped):
        store.refresh(*arguments, "load")
    store.refresh(*arguments, "load")

    expected = brute_force.suggestions(brute_force.friend_sets(new), 3)
    assert rows_of(store.suggestions.read()) == expected
    assert {row[0] for row in rows_of(store.last_changes.read())} == {103, 104, 105}


def test_erasure_is_idempotent_and_removes_closed_accounts(spark, tmp_path):
    links = links_frame(spark, {1: [2, 9], 2: [3, 4], 3: [1], 9: [4]})
    profiles = frame(spark, "profiles", [(1, 0, 20, 0, 0), (9, 0, 20, 0, 0)])
    inputs = frame(spark, "user_id BIGINT", [(9,)]), links, profiles, recommend(links)
    for _ in range(2):
        assert list(map(rows_of, erase_accounts(*inputs, str(tmp_path), n=1)[:3])) == [
            [(1, 2), (2, 3), (2, 4), (3, 1)],
            [(1, 0, 20, 0, 0)],
            [(1, 3, 1, 1, True), (2, 1, 1, 1, False), (3, 2, 1, 1, False)],
        ]


def test_erasure_reports_folders_still_containing_closed_accounts(spark, tmp_path):
    links = links_frame(spark, {1: [8, 9], 8: [2]})
    tables = links, frame(spark, "profiles", [(8, 0, 20, 0, 0)]), recommend(links)
    first_run, second_run = (
        erase_accounts(
            frame(spark, "user_id BIGINT", closed_ids), *tables, str(tmp_path), n=1
        )
        for closed_ids in ([(9,)], [(8,), (9,)])
    )
    stale_dirs = [
        f"{tmp_path}/{name}/000001-full"
        for name in ("links", "profiles", "suggestions")
    ]
    assert (first_run.folders_to_expire, second_run.folders_to_expire) == (
        [],
        stale_dirs,
    )
    assert rows_of(read_lines(spark, f"{tmp_path}/folders_to_expire")) == list(
        zip(stale_dirs)
    )


def test_file_job_reads_only_latest_export_from_flat_folder(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    profiles = frame(spark, "profiles", [])
    for adjacency in ({1: [2], 2: [3]}, {1: [2], 2: [4]}):
        export_files(links_frame(spark, adjacency), profiles, export_dir)
    results = recommend_from_files(
        spark, f"{export_dir}/friends", str(tmp_path / "out"), n=None
    )
    assert rows_of(read_lines(spark, results.path)) == [("1 4",)]
    with pytest.raises(ValueError, match="sub-folders"):
        read_lines(spark, export_dir)


def test_calculations_resume_without_reprocessing_or_duplicates(spark, tmp_path):
    files = {
        "early": ["1 2", "2 3"],
        "bad": ["1 2", "2 3", "x"],
        "late": ["1 2", "2 4"],
    }
    requests = frame(
        spark, "calc_requests", [(name, at(), "f", None, False, 1) for name in files]
    )
    uploads = frame(
        spark,
        "upload_lines",
        [
            (name, "base", *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )
    store = CalculationStore(spark, str(tmp_path))
    assert store.serve(requests.where("calculate_id <> 'late'"), uploads) == 2
    with stops_before_writing(store.ledger), pytest.raises(Stopped):
        store.serve(requests, uploads)
    assert rows_of(store.result_lines()) == [("early", "1 3")]
    assert rows_of(store.statuses(requests)) == [
        ("bad", False, "failed", "base", 3, None),
        ("early", False, "completed", None, None, 1),
        ("late", None, "pending", None, None, None),
    ]

    assert [store.serve(requests, uploads) for _ in range(2)] == [1, 0]
    assert rows_of(store.result_lines()) == [("early", "1 3"), ("late", "1 4")]
    assert rows_of(store.result_lines("late")) == [("late", "1 4")]
    assert rows_of(store.result_lines("bad")) == []
