"""The stored profile table, with one row per user so that scoring joins never duplicate pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, max_by, struct

from mutuals.jobs.link_store import BEFORE_ALL_EVENTS, STATE_COLUMNS, STATE_ORDER
from mutuals.operators import profile_events
from mutuals.operators.link_events import EVENT_ORDER
from mutuals.sources import text
from mutuals.sources.dataset import ATTRIBUTES, SCHEMAS
from mutuals.sources.scratch import materialize
from mutuals.sources.stored import StoredTable

_STATE_SCHEMA = f"{SCHEMAS['profiles']}, {STATE_COLUMNS}"


class ProfileStore:
    """Store for profiles under ``path``, tracking each one's latest event even after a file update.

    A deleted profile is kept as a tombstone without attributes, so that an older, late-arriving
    upsert cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.states = StoredTable(
            spark,
            f"{path}/profiles",
            _STATE_SCHEMA,
            key=["user_id"],
            bucket_by="user_id",
        )
        self.unusable_events = StoredTable(
            spark, f"{path}/unusable_profile_events", SCHEMAS["profile_events"]
        )
        self.rejected_lines = text.text_table(spark, f"{path}/rejected_profile_lines")

    def initialize(self, profiles: DataFrame) -> "ProfileStore":
        """Write the initial profile snapshot, which predates all events, unless already initialized."""
        if not self.states.exists():
            self.states.replace(
                profiles.selectExpr("*", *BEFORE_ALL_EVENTS, "true AS present")
            )
        return self

    def profiles(self) -> DataFrame:
        """Return the active profiles, with ``updated_at`` for those last set by an event."""
        active = self.states.read().where("present")
        updated_at = "IF(from_file, NULL, event_time) AS updated_at"
        return active.selectExpr("user_id", *ATTRIBUTES, updated_at)

    def merge_events(self, events: DataFrame, load_id: str) -> None:
        """Merge one load of events. Loads may overlap, be replayed and arrive out of order."""
        self.unusable_events.append(events.where(profile_events.is_unusable()), load_id)
        updates = profile_events.profile_states(events).withColumn(
            "from_file", lit(False)
        )
        existing = self.states.read_for(updates).where("event_time IS NOT NULL")
        matched = existing.join(
            updates.select("user_id").distinct(), "user_id", "left_semi"
        )
        latest = profile_events.latest_profile_states(
            updates.unionByName(matched), STATE_ORDER
        )
        self.states.upsert(latest, load_id)

    def upsert_profile_file(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Upsert the profile of each user in the file, using their line with the highest ``line_no``.

        Returns every resulting profile with an ``outcome`` of inserted, updated or unchanged.
        """
        rejects_table = None if strict else self.rejected_lines
        attributes = struct(*ATTRIBUTES)
        incoming = (
            text.quarantine_malformed(text.parse_profile_lines(lines), rejects_table)
            .groupBy("user_id")
            .agg(max_by(attributes, "line_no").alias("new"))
        )
        outcome = "IF(old IS NULL, 'inserted', IF(new <> old, 'updated', 'unchanged'))"
        changes = materialize(
            self.profiles()
            .select("user_id", attributes.alias("old"))
            .join(incoming, "user_id", "full")
            .withColumn("profile", coalesce("new", "old"))
            .selectExpr("user_id", "profile.*", f"{outcome} AS outcome"),
            "profile-changes",
        )
        updates = changes.where("outcome <> 'unchanged'")
        last_events = (
            self.states.read_for(updates).select("user_id", *EVENT_ORDER).dropna()
        )
        updates_with_events = updates.join(last_events, "user_id", "left")
        self.states.upsert(
            updates_with_events.selectExpr("*", "true AS from_file", "true AS present")
        )
        return changes
