"""Streaming jobs that incrementally update stored links, profiles, suggestions and calculations.

None of them uses a watermark: the stored tables hold enough state to handle arbitrarily late events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from mutuals.functions.instants import utc_date
from mutuals.jobs.calculations import CalculationStore
from mutuals.jobs.link_store import LinkStore
from mutuals.jobs.profile_store import ProfileStore
from mutuals.jobs.suggestion_store import SuggestionStore
from mutuals.operators import link_events
from mutuals.operators.links import LINK_KEYS, links_of
from mutuals.operators.lists import friend_lists
from mutuals.operators.mutual_friends import with_mutual_count
from mutuals.operators.scoring import score_pairs
from mutuals.reading import Reading
from mutuals.sources import text
from mutuals.sources.dataset import SCHEMAS
from mutuals.sources.scratch import materialize
from mutuals.sources.stored import StoredTable
from mutuals.streaming.batches import AVAILABLE_NOW, Trigger, start_batches


class CalculationStream:
    """Processes calculation requests as they arrive; the ledger prevents duplicate runs.

    ``uploads`` is an ``upload_table``. Each micro-batch re-reads the buckets for its requests, so a
    request's lines only have to be appended before the request arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        uploads: StoredTable,
        reading: Reading | str = Reading.DOCUMENTED,
    ):
        self._path, self._uploads = path, uploads
        self.store = CalculationStore(spark, path, reading)

    def start(
        self, requests: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start or resume processing a stream of requests."""
        return [
            start_batches(requests, self._serve, f"{self._path}/checkpoint", trigger)
        ]

    def _serve(self, requests: DataFrame, label: str) -> None:
        self.store.serve(requests, self._uploads)


class FriendFileStream:
    """Ingests friend files into a single link table, counting the occurrences of each link."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        schema = f"{SCHEMAS['friendships']}, times_listed BIGINT"
        self.links = StoredTable(spark, f"{path}/listed_links", schema, key=LINK_KEYS)
        self.rejected_lines = text.text_table(spark, f"{path}/rejected_friend_lines")

    def start(
        self, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start or resume processing a stream of friend file lines."""
        return [start_batches(lines, self._add, f"{self._path}/checkpoint", trigger)]

    def _add(self, lines: DataFrame, label: str) -> None:
        parsed = text.parse_friend_lines(lines)
        links = links_of(text.quarantine_malformed(parsed, self.rejected_lines, label))
        self.links.accumulate(
            links.groupBy(*LINK_KEYS).agg(count("*").alias("times_listed")), label
        )


class ProfileStream:
    """Applies upserts and deletes to a profile table initialized from ``profiles``."""

    def __init__(self, spark: SparkSession, path: str, profiles: DataFrame):
        self._path = path
        self.store = ProfileStore(spark, path).initialize(profiles)

    def start(
        self, events: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start or resume processing a stream of profile events."""
        return [
            start_batches(
                events, self.store.merge_events, f"{self._path}/checkpoint", trigger
            )
        ]


class SuggestionStream:
    """Maintains the top ``n`` suggestions per user, with ``links`` as the initial graph."""

    def __init__(self, spark: SparkSession, path: str, links: DataFrame, n: int):
        self._path = path
        self.links = LinkStore(spark, path).initialize(links).index_followers()
        self.store = SuggestionStore(spark, path, n).initialize(links)

    def start(
        self, events: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start or resume processing a stream of friend events."""
        return [
            start_batches(events, self._update, f"{self._path}/checkpoint", trigger)
        ]

    def _update(self, events: DataFrame, label: str) -> None:
        # Derive the affected users from the events rather than from the rows the merge changed,
        # so a retry still finds them after a failure between the two writes.
        self.links.merge_events(events, label)
        self.store.refresh(
            self.links, events.where(link_events.is_valid_event()), label
        )


class NewFriendScores:
    """Scores each incoming add event against a static graph and static profiles."""

    def __init__(
        self, spark: SparkSession, path: str, links: DataFrame, profiles: DataFrame
    ):
        self._path = path
        self._lists = friend_lists(links)
        self._profiles = profiles
        self.scores = StoredTable(
            spark,
            f"{path}/scored_adds",
            "event_id BIGINT, user_id BIGINT, friend_id BIGINT, mutual_count BIGINT, "
            "probability DOUBLE, received_on DATE",
            bucket_by="received_on",
        )

    def start(
        self, events: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start or resume processing a stream of friend events."""
        received_on = utc_date("received_at").alias("received_on")
        adds = events.where(link_events.is_add()).select(
            "event_id", *LINK_KEYS, received_on
        )
        return [start_batches(adds, self._score, f"{self._path}/checkpoint", trigger)]

    def _score(self, adds: DataFrame, label: str) -> None:
        # Duplicate events share an arrival time, so deduplication can skip other days' buckets.
        new_adds = adds.distinct().join(
            self.scores.read_for(adds), "event_id", "left_anti"
        )
        new_adds = materialize(new_adds, "new-adds")
        pairs = with_mutual_count(
            new_adds.withColumnRenamed("friend_id", "candidate_id"), self._lists
        )
        scores = score_pairs(pairs, self._profiles).withColumnRenamed(
            "candidate_id", "friend_id"
        )
        self.scores.append(scores, label)
        self.scores.compact_if_due()
