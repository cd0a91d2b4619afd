"""Batch maintenance of the stored links, profiles and suggestions."""

from pyspark.sql import DataFrame, SparkSession

from mutuals.jobs.erasure import erase_accounts
from mutuals.jobs.link_store import LinkStore
from mutuals.jobs.profile_store import ProfileStore
from mutuals.jobs.suggestion_store import SuggestionStore
from mutuals.operators import link_events, profile_events
from mutuals.operators.recommend import recommend
from mutuals.plans import FULL_LIST
from mutuals.sources.dataset import read_tables
from mutuals.sources.scratch import materialize, new_scratch_path
from mutuals.sources.stored import publish
from mutuals.streaming.replay import build_load_filters


def merge_friend_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the friend file into the link store and label each link as added, removed or kept."""
    links, lines = read_tables(spark, data_dir, "friendships", "friend_lines")
    return (
        LinkStore(spark, new_scratch_path(spark, "links"))
        .initialize(links)
        .merge_friend_file(lines)
    )


def upsert_profile_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the profile file and return each stored profile with its upsert outcome."""
    profiles, lines = read_tables(spark, data_dir, "profiles", "profile_lines")
    store = ProfileStore(spark, new_scratch_path(spark, "profiles")).initialize(
        profiles
    )
    return store.upsert_profile_file(lines)


def apply_friend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all friend events in batches, in arrival order, and return the resulting links."""
    links, events = read_tables(spark, data_dir, "friendships", "friend_events")
    store = LinkStore(spark, new_scratch_path(spark, "links")).initialize(links)
    for load_index, load_filter in enumerate(
        build_load_filters([events], "received_at")
    ):
        store.merge_events(events.where(load_filter), f"load-{load_index}")
    return store.edges()


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored top-10 recommendations from friend events and return the changes."""
    links, events = read_tables(spark, data_dir, "friendships", "friend_events")
    path = new_scratch_path(spark, "refresh")
    load_id = "all-events"
    link_store = LinkStore(spark, path).initialize(links)
    suggestion_store = SuggestionStore(spark, path, FULL_LIST).initialize(links)
    link_store.merge_events(events, load_id)
    suggestion_store.refresh(
        link_store, events.where(link_events.is_valid_event()), load_id
    )
    return suggestion_store.last_changes.read()


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 profile history, with a validity interval for each version."""
    history = profile_events.build_profile_history(
        *read_tables(spark, data_dir, "profiles", "profile_events")
    )
    return publish(history, new_scratch_path(spark, "profile-history"))


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts and return the top-10 recommendations with replacements flagged."""
    links, profiles, events = read_tables(
        spark, data_dir, "friendships", "profiles", "profile_events"
    )
    closed_users = profile_events.closed_accounts(events)
    suggestions = materialize(recommend(links, FULL_LIST), "suggestions")
    path = new_scratch_path(spark, "erased")
    return erase_accounts(
        closed_users, links, profiles, suggestions, path, FULL_LIST
    ).suggestions
