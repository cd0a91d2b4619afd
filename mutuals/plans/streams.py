"""Queries that replay the dataset's feeds through the streaming jobs.

Each query returns the job's output table after the entire feed has been processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mutuals.operators.skew import task_count
from mutuals.plans import SHORT_LIST
from mutuals.sources.dataset import read_table, read_tables
from mutuals.sources.scratch import new_scratch_path
from mutuals.streaming import behaviour, upkeep, windows
from mutuals.streaming.replay import StartQueries, replay_feeds, replay_lines


def _replay(
    spark: SparkSession, data_dir: str, start: StartQueries, *feeds: str
) -> None:
    tables = {name: read_table(spark, data_dir, name) for name in feeds}
    replay_feeds(start, "received_at", **tables)


def _replay_with_state(spark: SparkSession, data_dir: str, start: StartQueries) -> None:
    num_partitions = task_count(
        spark, read_table(spark, data_dir, "friend_events").count()
    )
    _replay(
        spark,
        data_dir,
        partial(start, state_partitions=num_partitions),
        "friend_events",
    )


def stream_friend_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest friend files as a stream and return each link with its occurrence count."""
    job = upkeep.FriendFileStream(spark, new_scratch_path(spark, "friend-files"))
    replay_lines(job.start, read_table(spark, data_dir, "friend_lines"))
    return job.links.read()


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's top-3 recommendations as links are added and removed."""
    links = read_table(spark, data_dir, "friendships")
    job = upkeep.SuggestionStream(
        spark, new_scratch_path(spark, "suggestions"), links, SHORT_LIST
    )
    _replay(spark, data_dir, job.start, "friend_events")
    return job.store.suggestions.read()


def stream_profile_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streaming upserts and deletes to the profile table."""
    profiles = read_table(spark, data_dir, "profiles")
    job = upkeep.ProfileStream(spark, new_scratch_path(spark, "profiles"), profiles)
    _replay(spark, data_dir, job.start, "profile_events")
    return job.store.profiles()


def stream_score_new_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each add event with its mutual friend count and demographic score."""
    links, profiles = read_tables(spark, data_dir, "friendships", "profiles")
    job = upkeep.NewFriendScores(
        spark, new_scratch_path(spark, "scored-adds"), links, profiles
    )
    _replay(spark, data_dir, job.start, "friend_events")
    return job.scores.read().drop("received_on")


def stream_friend_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adds, removes and active users per hour, dropping events more than an hour late."""
    job = windows.HourlyActivity(spark, new_scratch_path(spark, "activity"))
    _replay_with_state(spark, data_dir, job.start)
    return job.hours.read()


def stream_trending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 accounts by new followers in each 24-hour sliding window."""
    job = windows.TrendingAccounts(spark, new_scratch_path(spark, "trending"))
    _replay_with_state(spark, data_dir, job.start)
    return job.rankings.read()


def stream_add_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions in which a user added at least 15 distinct friends."""
    job = behaviour.AddBursts(spark, new_scratch_path(spark, "bursts"))
    _replay(spark, data_dir, job.start, "friend_events")
    return job.bursts.read()


def stream_suggestion_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each impression to its first matching add event in the next 24 hours, if any."""
    job = behaviour.SuggestionConversions(spark, new_scratch_path(spark, "conversions"))
    _replay(spark, data_dir, job.start, "shown_pairs", "friend_events")
    return job.conversions.read()
