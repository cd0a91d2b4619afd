"""The stored link table, updated incrementally from events and exported friend files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by

from mutuals.operators import link_events
from mutuals.operators.links import LINK_KEYS, links_of, filter_valid_links
from mutuals.operators.lists import FriendLists, friend_lists
from mutuals.operators.skew import lookup_join
from mutuals.sources import text
from mutuals.sources.dataset import SCHEMAS
from mutuals.sources.scratch import materialize, scratch_block, zstd_compression
from mutuals.sources.stored import StoredTable

# A change from a file sorts immediately after the latest event known for its row.
STATE_ORDER = [*link_events.EVENT_ORDER, "from_file"]
STATE_COLUMNS = (
    "event_time TIMESTAMP, event_id BIGINT, from_file BOOLEAN, present BOOLEAN"
)
BEFORE_ALL_EVENTS = ("NULL AS event_time", "NULL AS event_id", "false AS from_file")


class LinkStore:
    """Store for links under ``path``, tracking the latest event for each.

    A link removed by an event or a file is kept as a tombstone, with ``present`` set to false.
    This prevents an older, late-arriving add event from restoring the link.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schema = SCHEMAS["friendships"]
        self.states = StoredTable(
            spark,
            f"{path}/links",
            f"{schema}, {STATE_COLUMNS}",
            LINK_KEYS,
            bucket_by="user_id",
        )
        self.followers = StoredTable(
            spark, f"{path}/followers", schema, LINK_KEYS, bucket_by="friend_id"
        )
        self.unusable_events = StoredTable(
            spark, f"{path}/unusable_friend_events", SCHEMAS["friend_events"]
        )
        self.rejected_lines = text.text_table(spark, f"{path}/rejected_friend_lines")

    def initialize(self, links: DataFrame) -> "LinkStore":
        """Write the initial link snapshot, which predates all events, unless already initialized."""
        if not self.states.exists():
            with scratch_block(self._spark), zstd_compression(self._spark):
                # Links clustered by user compress better, on disk and in every later shuffle.
                edges = friend_lists(links).edges()
                self.states.replace(
                    edges.selectExpr(*LINK_KEYS, *BEFORE_ALL_EVENTS, "true AS present")
                )
        return self

    def index_followers(self) -> "LinkStore":
        """Enable a reverse index by ``friend_id``. Links removed later remain in the index."""
        if not self.followers.exists():
            with zstd_compression(self._spark):
                self.followers.replace(self.edges())
        return self

    def edges(self) -> DataFrame:
        """Return the active links, with ``last_added_at`` for those last set by an event."""
        active = self.states.read().where("present")
        return active.selectExpr(
            *LINK_KEYS, "IF(from_file, NULL, event_time) AS last_added_at"
        )

    def lists(self) -> FriendLists:
        """Return all current friend lists, deduplicating and grouping the links in one shuffle."""

        def get_active_links(df: DataFrame) -> DataFrame:
            latest = df.groupBy(*LINK_KEYS).agg(
                max_by("present", "_write").alias("present")
            )
            return latest.where("present").select(*LINK_KEYS)

        versions = self.states.versions().select(*LINK_KEYS, "present", "_write")
        return FriendLists.pack(versions, settle=get_active_links)

    def links_from(self, users: DataFrame) -> DataFrame:
        """Return the active links in the buckets that contain these users' friend lists."""
        return self.states.read_for(users).where("present").select(*LINK_KEYS)

    def links_to(self, users: DataFrame) -> DataFrame:
        """Return a superset of the active links to these users; all links without a follower index."""
        if not self.followers.exists():
            return self.edges().select(*LINK_KEYS)
        return self.followers.read_for(users.selectExpr("user_id AS friend_id"))

    def merge_events(self, events: DataFrame, load_id: str) -> None:
        """Merge one load of events. Loads may overlap, be replayed and arrive out of order."""
        self.unusable_events.append(
            events.where(link_events.is_invalid_event()), load_id
        )
        updates = link_events.to_link_states(events).withColumn("from_file", lit(False))
        existing = self.states.read_for(updates).where("event_time IS NOT NULL")
        matched = existing.join(
            updates.select(*LINK_KEYS).distinct(), LINK_KEYS, "left_semi"
        )
        self._index(updates.where("present"), load_id)
        latest = link_events.get_latest_link_states(
            updates.unionByName(matched), STATE_ORDER
        )
        self.states.upsert(latest, load_id)

    def merge_friend_file(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Replace the friend list of every user in the file, leaving other users unchanged.

        Returns each link that exists before or after, with an ``outcome`` of added, removed or kept.
        """
        rejects_table = None if strict else self.rejected_lines
        adjacency = text.quarantine_malformed(
            text.parse_friend_lines(lines), rejects_table
        )
        file_users = adjacency.selectExpr("user_id", "true AS named").distinct()
        existing = lookup_join(
            self.edges().select(*LINK_KEYS), file_users, ["user_id"], "left"
        )
        outcome = (
            "IF(NOT bool_or(before), 'added', IF(bool_or(after), 'kept', 'removed'))"
        )
        changes = materialize(
            existing.selectExpr(*LINK_KEYS, "true AS before", "named IS NULL AS after")
            .union(
                filter_valid_links(links_of(adjacency)).selectExpr(
                    *LINK_KEYS, "false", "true"
                )
            )
            .groupBy(*LINK_KEYS)
            .agg(expr(outcome).alias("outcome")),
            "link-changes",
        )
        updates = changes.where("outcome <> 'kept'").selectExpr(
            *LINK_KEYS, "true AS from_file", "outcome = 'added' AS present"
        )
        last_events = (
            self.states.read_for(updates)
            .select(*LINK_KEYS, *link_events.EVENT_ORDER)
            .dropna()
        )
        self._index(updates.where("present"))
        self.states.upsert(updates.join(last_events, LINK_KEYS, "left"))
        return changes

    def _index(self, added_links: DataFrame, load_id: str | None = None) -> None:
        """Update the follower index. Call before writing links so a crash cannot leave any unindexed."""
        if self.followers.exists():
            self.followers.upsert(added_links.select(*LINK_KEYS).distinct(), load_id)
