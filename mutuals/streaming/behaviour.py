"""Streaming user behaviour analytics: friend-add bursts and suggestion conversions.

Spark's session windows and stream-stream outer joins emit a row only after the watermark passes it,
and they process all rows for a user or pair in one task. These jobs must report open sessions and
unmatched impressions immediately, so they keep recent adds in a stored table instead and use the
batch operators to recompute only the users and pairs affected by each micro-batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mutuals.functions.instants import at_most_after
from mutuals.operators import link_events
from mutuals.operators.links import LINK_KEYS, PAIR_KEYS, as_pairs
from mutuals.operators.skew import lookup_join
from mutuals.sources.scratch import materialize
from mutuals.sources.stored import StoredTable
from mutuals.streaming.batches import (
    DELIVERY_SLACK,
    AVAILABLE_NOW,
    Trigger,
    start_batches,
)

_ADD_SCHEMA = "event_id BIGINT, user_id BIGINT, friend_id BIGINT, event_time TIMESTAMP, received_at TIMESTAMP"
_SHOWING_COLUMNS = ["showing_id", *PAIR_KEYS, "shown_at"]


def _filter_on_time_adds(events: DataFrame, lateness: timedelta) -> DataFrame:
    is_on_time = at_most_after("received_at", "event_time", lateness)
    return events.where(link_events.is_add() & is_on_time).drop("kind")


def _is_recent(timestamp_col: str, adds: DataFrame, retention: timedelta) -> Column:
    """Check that the timestamp lags the latest ``received_at`` by at most ``retention`` plus slack."""
    return at_most_after(
        adds.agg(F.max("received_at")).scalar(),
        timestamp_col,
        retention + DELIVERY_SLACK,
    )


class AddBursts:
    """Flags sessions in which a user adds at least ``min_people`` people.

    A late add can extend a session or merge two, which replaces their stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_people: int = 15,
        gap: timedelta = timedelta(minutes=10),
        lateness: timedelta = timedelta(hours=24),
    ):
        self._path = path
        self._min_people = min_people
        self._gap = gap
        self._lateness = lateness
        self.recent_adds = StoredTable(spark, f"{path}/recent_adds", _ADD_SCHEMA)
        self.bursts = StoredTable(
            spark,
            f"{path}/bursts",
            "user_id BIGINT, first_add_at TIMESTAMP, last_add_at TIMESTAMP, add_count BIGINT, "
            "people_added BIGINT",
            key=["user_id", "first_add_at"],
        )

    def start(
        self, events: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start or resume the job on a stream of friend events."""
        adds = _filter_on_time_adds(events, self._lateness)
        return [start_batches(adds, self._update, f"{self._path}/checkpoint", trigger)]

    def _update(self, adds: DataFrame, label: str) -> None:
        self.recent_adds.append(adds.distinct(), label)
        affected_users = adds.select("user_id").distinct()
        user_adds = lookup_join(
            self.recent_adds.read(), affected_users, ["user_id"], "left_semi"
        )
        user_adds = materialize(user_adds.distinct(), "open-adds")
        candidate_keys = user_adds.selectExpr(
            "user_id", "event_time AS first_add_at"
        ).distinct()
        self.bursts.upsert(
            link_events.find_add_bursts(user_adds, self._gap, self._min_people),
            label,
            clear=self.bursts.read().join(
                candidate_keys, candidate_keys.columns, "left_semi"
            ),
        )
        self.recent_adds.compact_if_due(self._of_open_sittings)

    def _of_open_sittings(self, adds: DataFrame) -> DataFrame:
        is_session_open = _is_recent("last_add_at", adds, self._lateness + self._gap)
        return link_events.with_sessions(adds, self._gap).where(is_session_open)


class SuggestionConversions:
    """Tracks each impression, setting ``added_at`` if the candidate is added in the attribution window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within: timedelta = timedelta(hours=24),
        lateness: timedelta = timedelta(days=7),
    ):
        self._path = path
        self._within = within
        self._lateness = lateness
        self.recent_adds = StoredTable(spark, f"{path}/recent_adds", _ADD_SCHEMA)
        self.conversions = StoredTable(
            spark,
            f"{path}/conversions",
            "showing_id BIGINT, user_id BIGINT, candidate_id BIGINT, shown_at TIMESTAMP, "
            "added_at TIMESTAMP",
            key=["showing_id", "shown_at"],
        )

    def start(
        self,
        impressions: DataFrame,
        events: DataFrame,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> list[StreamingQuery]:
        """Start or resume the job on streams of suggestion impressions and friend events."""
        is_on_time = at_most_after("received_at", "shown_at", self._lateness)
        valid_impressions = (
            impressions.dropna(subset=PAIR_KEYS)
            .where(is_on_time)
            .select(*_SHOWING_COLUMNS)
        )
        combined = valid_impressions.unionByName(
            _filter_on_time_adds(events, self._lateness), allowMissingColumns=True
        )
        return [
            start_batches(combined, self._match, f"{self._path}/checkpoint", trigger)
        ]

    def _match(self, batch: DataFrame, label: str) -> None:
        adds = batch.where("event_id IS NOT NULL")
        self.recent_adds.append(adds.distinct(), label)

        earliest_add_time = adds.agg(F.min("event_time")).scalar()
        is_in_window = at_most_after(earliest_add_time, "shown_at", self._within)
        eligible = self.conversions.read().where(is_in_window)
        matched = eligible.join(
            as_pairs(adds).distinct(), PAIR_KEYS, "left_semi"
        ).select(*_SHOWING_COLUMNS)
        new_impressions = batch.where("showing_id IS NOT NULL").select(
            *_SHOWING_COLUMNS
        )
        impressions = materialize(
            new_impressions.union(matched).distinct(), "open-showings"
        )

        suggested_links = impressions.select(*PAIR_KEYS).distinct().toDF(*LINK_KEYS)
        matching_adds = lookup_join(
            self.recent_adds.read(), suggested_links, LINK_KEYS, "left_semi"
        )
        self.conversions.upsert(
            link_events.conversions(impressions, matching_adds, self._within), label
        )
        self.recent_adds.compact_if_due(
            lambda df: df.where(
                _is_recent("event_time", df, self._lateness + self._within)
            )
        )
