"""Streaming jobs recover from mid-batch failures without data loss or duplicates."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from mutuals.plans import calculations_sql, streams_sql
from mutuals.sources.dataset import read_table
from mutuals.sources.stored import COMPACTION_SETTING
from mutuals.sources.uploads import store_upload_lines
from mutuals.streaming import behaviour, upkeep, windows
from mutuals.streaming.batches import read_feed_stream
from mutuals.streaming.replay import replay_feeds, replay_lines, await_queries
from tests.support.awkward import MALFORMED_FRIEND_LINES
from tests.support.frames import assert_same_table, at, run_sql, settings
from tests.support.stops import stops_after_writing


@pytest.fixture(autouse=True)
def compact_after_every_batch(spark):
    with settings(spark, {COMPACTION_SETTING: 1}):
        yield


@pytest.fixture
def table(spark, data_dirs):
    return lambda name: read_table(spark, data_dirs["awkward"], name)


@pytest.fixture
def check(data_dirs):
    return lambda df, sql: assert_same_table(
        df.toArrow(), run_sql(data_dirs["awkward"], sql)
    )


def make_start_failing_once(job, target_table):
    """Wrap ``job.start`` to fail the second load after writing ``target_table``, then restart."""
    calls = []

    def start(*streams):
        calls.append(streams)
        if len(calls) == 2:
            expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
            with stops_after_writing(target_table), expect_failure:
                await_queries(job.start(*streams))
        return job.start(*streams)

    return start


def test_friend_files(spark, tmp_path, table, check):
    job = upkeep.FriendFileStream(spark, str(tmp_path))
    replay_lines(make_start_failing_once(job, job.links), table("friend_lines"))
    check(job.links.read(), streams_sql.STREAM_FRIEND_FILE_INGEST)
    assert job.rejected_lines.read().count() == len(MALFORMED_FRIEND_LINES)


def test_calculations(spark, tmp_path, table, check):
    uploads = store_upload_lines(table("upload_lines"), str(tmp_path / "uploads"))
    job = upkeep.CalculationStream(spark, str(tmp_path), uploads)
    start = make_start_failing_once(job, job.store.ledger)
    replay_feeds(start, "submitted_at", loads=2, calc_requests=table("calc_requests"))
    check(job.store.result_lines(), calculations_sql.STREAM_CALCULATION_REQUESTS)


def test_profiles(spark, tmp_path, table, check):
    job = upkeep.ProfileStream(spark, str(tmp_path), table("profiles"))
    start = make_start_failing_once(job, job.store.unusable_events)
    replay_feeds(start, "received_at", profile_events=table("profile_events"))
    check(job.store.profiles(), streams_sql.STREAM_PROFILE_UPSERTS)


def test_suggestions(spark, tmp_path, table, check):
    job = upkeep.SuggestionStream(spark, str(tmp_path), table("friendships"), n=3)
    start = make_start_failing_once(job, job.links.states)
    replay_feeds(start, "received_at", loads=2, friend_events=table("friend_events"))
    check(job.store.suggestions.read(), streams_sql.STREAM_RECOMMENDATIONS)


def test_scoring_deduplicates_redelivered_events(spark, tmp_path, table, check):
    job = upkeep.NewFriendScores(
        spark, str(tmp_path), table("friendships"), table("profiles")
    )
    start = make_start_failing_once(job, job.scores)
    input_dir = str(tmp_path / "inbox")
    for batch_df in (
        table("friend_events").where("user_id > 20"),
        table("friend_events"),
    ):
        batch_df.write.mode("append").parquet(input_dir)
        await_queries(start(read_feed_stream(spark, input_dir, "friend_events")))
    check(job.scores.read().drop("received_on"), streams_sql.STREAM_SCORE_NEW_FRIENDS)


def test_hourly_activity(spark, tmp_path, table, check):
    job = windows.HourlyActivity(spark, str(tmp_path))
    events = table("friend_events")
    replay_feeds(
        make_start_failing_once(job, job.hours), "received_at", friend_events=events
    )
    check(job.hours.read(), streams_sql.STREAM_FRIEND_ACTIVITY)
    aggregated_count = job.hours.read().selectExpr("sum(adds + removes)").first()[0]
    assert (
        aggregated_count + job.set_aside.read().distinct().count()
        == events.distinct().count()
    )


def test_trending_accounts_evict_closed_windows(spark, tmp_path, table, check):
    job = windows.TrendingAccounts(spark, str(tmp_path))
    queries = []
    start = make_start_failing_once(job, job.rankings)

    def start_and_capture(events):
        queries[:] = start(events)
        return queries

    replay_feeds(start_and_capture, "received_at", friend_events=table("friend_events"))
    check(job.rankings.read(), streams_sql.STREAM_TRENDING_ACCOUNTS)
    assert all(state.numRowsRemoved for state in queries[0].lastProgress.stateOperators)


def test_bursts_evict_closed_sessions(spark, tmp_path, table, check):
    job = behaviour.AddBursts(spark, str(tmp_path))
    start = make_start_failing_once(job, job.recent_adds)
    replay_feeds(start, "received_at", loads=6, friend_events=table("friend_events"))
    check(job.bursts.read(), streams_sql.STREAM_ADD_BURSTS)
    assert job.recent_adds.read().where(col("event_time") < at(days=7)).isEmpty()


def test_conversions_evict_expired_add_events(spark, tmp_path, table, check):
    job = behaviour.SuggestionConversions(spark, str(tmp_path))
    feeds = {name: table(name) for name in ("shown_pairs", "friend_events")}
    replay_feeds(
        make_start_failing_once(job, job.recent_adds), "received_at", loads=6, **feeds
    )
    check(job.conversions.read(), streams_sql.STREAM_SUGGESTION_CONVERSIONS)
    assert job.recent_adds.read().where(col("event_time") < at(days=3)).isEmpty()
