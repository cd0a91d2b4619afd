"""Streaming counts over event-time windows.

Spark's state store deduplicates rows within each window until the watermark closes the window.
New rows are added to the stored counts immediately, so the tables also include open windows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when, window
from pyspark.sql.streaming import StreamingQuery

from mutuals.functions.instants import at_most_after, to_interval_string
from mutuals.operators import link_events
from mutuals.operators.links import LINK_KEYS
from mutuals.operators.ordered import top_n_per_group
from mutuals.sources.dataset import SCHEMAS
from mutuals.sources.stored import StoredTable
from mutuals.streaming.batches import (
    AVAILABLE_NOW,
    Trigger,
    deduplicate_stream,
    start_batches,
    start_stateful,
    with_event_watermark,
)

_WINDOW_ACCOUNT_KEY = ["window_start", "friend_id"]


class HourlyActivity:
    """Counts adds, removes and active users per hour, quarantining late and invalid events."""

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = timedelta(hours=1)
    ):
        self._path, self._lateness = path, lateness
        self.hours = StoredTable(
            spark,
            f"{path}/hourly_activity",
            "window_start TIMESTAMP, adds BIGINT, removes BIGINT, active_users BIGINT",
            key=["window_start"],
        )
        self.set_aside = StoredTable(
            spark,
            f"{path}/uncounted_events",
            f"{SCHEMAS['friend_events']}, reason STRING",
        )

    def start(
        self,
        events: DataFrame,
        trigger: Trigger = AVAILABLE_NOW,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume processing a stream of friend events."""
        on_time = at_most_after("received_at", "event_time", self._lateness)
        reject_reason = when(link_events.is_invalid_event(), "unusable").when(
            ~on_time, "late"
        )
        rejected = events.withColumn("reason", reject_reason).where(
            "reason IS NOT NULL"
        )
        # Unpivot each event into one row for its event ID and one for its user ID, so a single
        # deduplication yields all three exact counts.
        distinct_ids = deduplicate_stream(
            with_event_watermark(events.where(reject_reason.isNull()), self._lateness)
            .withColumn("window", window("event_time", "1 hour"))
            .selectExpr(
                "window", "stack(2, kind, event_id, 'user', user_id) AS (sighting, id)"
            )
        )
        checkpoint_dir = f"{self._path}/checkpoint"
        return [
            start_stateful(
                distinct_ids,
                self._count,
                f"{checkpoint_dir}/counts",
                trigger,
                state_partitions,
            ),
            start_batches(
                rejected, self.set_aside.append, f"{checkpoint_dir}/uncounted", trigger
            ),
        ]

    def _count(self, distinct_ids: DataFrame, label: str) -> None:
        counts = distinct_ids.groupBy(col("window.start").alias("window_start")).agg(
            expr("count_if(sighting = 'add') AS adds"),
            expr("count_if(sighting = 'remove') AS removes"),
            expr("count_if(sighting = 'user') AS active_users"),
        )
        self.hours.accumulate(counts, label)


class TrendingAccounts:
    """Maintains the top ``n`` accounts by distinct new followers in each sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n: int = 10,
        duration: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
        lateness: timedelta = timedelta(hours=24),
    ):
        self._path = path
        self._n = n
        self._lateness = lateness
        self._window = window(
            "event_time", to_interval_string(duration), to_interval_string(slide)
        )
        schema = "window_start TIMESTAMP, friend_id BIGINT, new_followers BIGINT"
        self.followers = StoredTable(
            spark, f"{path}/followers", schema, key=_WINDOW_ACCOUNT_KEY
        )
        self.rankings = StoredTable(
            spark, f"{path}/trending", f"{schema}, rank INT", key=["window_start"]
        )

    def start(
        self,
        events: DataFrame,
        trigger: Trigger = AVAILABLE_NOW,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume processing a stream of friend events."""
        on_time = at_most_after("received_at", "event_time", self._lateness)
        adds = with_event_watermark(
            events.where(link_events.is_add() & on_time), self._lateness
        )
        follows = deduplicate_stream(adds.select(self._window, *LINK_KEYS))
        checkpoint_dir = f"{self._path}/checkpoint"
        return [
            start_stateful(
                follows, self._rerank, checkpoint_dir, trigger, state_partitions
            )
        ]

    def _rerank(self, follows: DataFrame, label: str) -> None:
        follows = follows.withColumn("window_start", col("window.start"))
        increments = follows.groupBy(*_WINDOW_ACCOUNT_KEY).agg(
            count("*").alias("new_followers")
        )
        self.followers.accumulate(increments, label)

        # Counts never decrease, so only the previous top n and the updated accounts need ranking.
        updated_counts = self.followers.read().join(
            increments, _WINDOW_ACCOUNT_KEY, "left_semi"
        )
        windows = follows.select("window_start").distinct()
        previous_top_n = (
            self.rankings.read().join(windows, "window_start", "left_semi").drop("rank")
        )
        candidates = (
            previous_top_n.unionByName(updated_counts)
            .groupBy(*_WINDOW_ACCOUNT_KEY)
            .agg(F.max("new_followers").alias("new_followers"))
        )
        order_by = [desc("new_followers"), "friend_id"]
        self.rankings.upsert(
            top_n_per_group(candidates, ["window_start"], order_by, self._n), label
        )
