"""Process link add and remove events, which may be late, duplicated or out of order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    struct,
    when,
)

from mutuals.functions.instants import at_most_after, period_index, utc_date
from mutuals.operators.links import LINK_KEYS, PAIR_KEYS, filter_valid_links
from mutuals.operators.ordered import Ordered
from mutuals.operators.skew import lookup_join
from mutuals.sources.scratch import materialize_with_count

EVENT_ORDER = ["event_time", "event_id"]


def is_valid_event() -> Column:
    """Return whether an event is an add or a remove between two distinct, non-null users."""
    return expr("user_id <> friend_id AND kind IN ('add', 'remove')")


def is_invalid_event() -> Column:
    """Return the null-safe negation of ``is_valid_event``, so null fields count as invalid."""
    return ~is_valid_event().eqNullSafe(True)


def is_add() -> Column:
    """Return whether an event is a valid add."""
    return expr("user_id <> friend_id AND kind = 'add'")


def to_link_states(events: DataFrame) -> DataFrame:
    """Convert each valid event to a link state: a ``present`` flag with the event time and id."""
    return events.where(is_valid_event()).selectExpr(
        *LINK_KEYS, *EVENT_ORDER, "kind = 'add' AS present"
    )


def get_latest_link_states(
    states: DataFrame, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the latest state of each link, ordered by event time and then event id by default."""
    latest = F.max(struct(*order, "present")).alias("latest")
    return states.groupBy(*LINK_KEYS).agg(latest).select(*LINK_KEYS, "latest.*")


def daily_growth(links: DataFrame, events: DataFrame) -> DataFrame:
    """Count links gained, links lost, no-op events and end-of-day total links per UTC day."""
    edges, edge_count = materialize_with_count(
        filter_valid_links(links).distinct(), "edges"
    )
    states = to_link_states(events).distinct()
    daily_counts = (
        Ordered.by(states, LINK_KEYS, EVENT_ORDER)
        .previous(before=col("present"))
        .result()
        .join(edges.withColumn("stored", lit(True)), LINK_KEYS, "left")
        .withColumn(
            "change", expr("int(present) - int(coalesce(before, stored, false))")
        )
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            expr("count_if(change > 0) AS gained"),
            expr("count_if(change < 0) AS lost"),
            expr("count_if(change = 0) AS no_effect"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    net_gain = F.sum(expr("gained - lost")).over(Window.orderBy("event_date"))
    return daily_counts.withColumn("edges_at_end", net_gain + edge_count)


def with_sessions(adds: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize adds per user, adding each session's ``first_add_at`` and ``last_add_at``.

    Adds in the same time bucket of length ``gap`` always share a session. Each bucket is
    pre-aggregated to one row, so the per-user window processes only a few rows per hour regardless
    of event volume. ``adds`` is read more than once.
    """
    adds = adds.withColumn("period", period_index("event_time", gap))
    user_window = Window.partitionBy("user_id").orderBy("period")
    session_window = Window.partitionBy("user_id", "first_add_at")
    is_same_session = at_most_after("first", lag("last").over(user_window), gap)
    session_bounds = (
        adds.groupBy("user_id", "period")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first")))
        .withColumn("first_add_at", F.max("opening").over(user_window))
        .withColumn("last_add_at", F.max("last").over(session_window))
        .select("user_id", "period", "first_add_at", "last_add_at")
    )
    return lookup_join(adds, session_bounds, ["user_id", "period"]).drop("period")


def find_add_bursts(adds: DataFrame, gap: timedelta, min_people: int) -> DataFrame:
    """Return the sessions in which a user added at least ``min_people`` distinct people."""
    return (
        with_sessions(adds, gap)
        .groupBy("user_id", "first_add_at", "last_add_at")
        .agg(
            count("*").alias("add_count"),
            count_distinct("friend_id").alias("people_added"),
        )
        .where(col("people_added") >= min_people)
    )


def conversions(
    impressions: DataFrame, adds: DataFrame, attribution_window: timedelta
) -> DataFrame:
    """Add ``added_at`` to each impression: its pair's next add within ``attribution_window``.

    Impressions and adds are unioned into one timeline per pair, and each impression takes the first
    add at or after it. A range join would instead cross a hot pair's impressions with all its adds.
    """
    timeline = impressions.selectExpr(
        *PAIR_KEYS, "shown_at AS at", "false AS is_add", "showing_id"
    ).union(adds.selectExpr(*LINK_KEYS, "event_time", "true", "NULL"))
    return (
        Ordered.by(timeline, PAIR_KEYS, ["at", "is_add", "showing_id"])
        .following(next_add=expr("IF(is_add, at, NULL)"))
        .result()
        .where("NOT is_add")
        .select(
            "showing_id",
            *PAIR_KEYS,
            col("at").alias("shown_at"),
            when(
                at_most_after("next_add", "at", attribution_window), col("next_add")
            ).alias("added_at"),
        )
    )
