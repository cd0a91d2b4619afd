"""Audit suggestion impressions against the point-in-time state of the graph.

As-of lookups are unioned into the event timeline of their link or account and take the preceding
state. The cost per pair is therefore O(impressions + events) rather than O(impressions * events).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, expr

from mutuals.operators import link_events, profile_events
from mutuals.operators.links import LINK_KEYS, PAIR_KEYS, filter_valid_links
from mutuals.operators.lists import friend_lists
from mutuals.operators.mutual_friends import mutual_friends
from mutuals.operators.ordered import Ordered
from mutuals.operators.skew import find_hot_keys, skew_join
from mutuals.sources.scratch import materialize, zstd_compression

_VERDICT_SQL = """
    CASE WHEN user_id = candidate_id THEN 'self'
        WHEN is_closed THEN 'closed'
        WHEN is_friend THEN 'already_friend'
        WHEN first_dismissed_at < shown_at THEN 'dismissed_before'
        WHEN mutual_count = 0 THEN 'no_mutual_friend'
        ELSE 'fit' END AS verdict
"""


def audit_impressions(
    impressions: DataFrame,
    links: DataFrame,
    friend_events: DataFrame,
    account_events: DataFrame,
) -> DataFrame:
    """Compute ``mutual_count`` and ``verdict`` per distinct impression with non-null pair keys.

    ``links`` is the graph snapshot before all events. Events at the exact impression time are
    included. The verdict is the first match among self, closed, already_friend, dismissed_before
    and no_mutual_friend, and defaults to fit.
    """
    valid_impressions = impressions.dropna(subset=PAIR_KEYS)
    valid_links = filter_valid_links(links)
    first_dismissal = expr(
        "min(IF(NOT accepted, shown_at, NULL)) AS first_dismissed_at"
    )
    with zstd_compression(impressions.sparkSession):
        deduplicated = materialize(
            valid_impressions.select("showing_id", *PAIR_KEYS, "shown_at").distinct(),
            "showings",
        )
        pairs = materialize(
            valid_impressions.groupBy(*PAIR_KEYS).agg(first_dismissal), "shown-pairs"
        )
        (impression_hot_keys,) = find_hot_keys(deduplicated, PAIR_KEYS)

        all_time_lists = friend_lists(
            valid_links.union(
                friend_events.where(link_events.is_add()).select(*LINK_KEYS)
            )
        )
        pair_mutuals = materialize(
            mutual_friends(pairs.select(*PAIR_KEYS), all_time_lists), "mutual-friends"
        )
        (mutual_hot_keys,) = find_hot_keys(pair_mutuals, PAIR_KEYS)
        paths = skew_join(
            deduplicated,
            pair_mutuals,
            PAIR_KEYS,
            left_hot=impression_hot_keys,
            right_hot=mutual_hot_keys,
        )
        paths = materialize(paths, "shown-paths")
    path_edges_sql = (
        "stack(2, user_id, via_id, via_id, candidate_id) AS (user_id, friend_id)"
    )
    link_lookups = paths.selectExpr(
        "showing_id", "shown_at", "via_id", path_edges_sql
    ).union(deduplicated.selectExpr("showing_id", "shown_at", "NULL", *PAIR_KEYS))
    initial_states = valid_links.selectExpr(*LINK_KEYS, "NULL", "NULL", "true")
    mutual_counts = (
        _join_state_as_of(
            link_lookups,
            link_events.to_link_states(friend_events).union(initial_states),
            LINK_KEYS,
        )
        .groupBy("showing_id", "via_id")
        .agg(bool_and("present").alias("present"))
        .groupBy("showing_id")
        .agg(
            expr("count_if(present AND via_id IS NOT NULL) AS mutual_count"),
            expr("bool_or(present AND via_id IS NULL) AS is_friend"),
        )
    )

    candidates = deduplicated.selectExpr(
        "showing_id", "shown_at", "candidate_id AS user_id"
    )
    closure_states = profile_events.profile_states(account_events).selectExpr(
        "user_id", *link_events.EVENT_ORDER, "NOT present AS present"
    )
    candidate_status = _join_state_as_of(candidates, closure_states, ["user_id"])
    return (
        skew_join(deduplicated, pairs, PAIR_KEYS, left_hot=impression_hot_keys)
        .join(mutual_counts, "showing_id")
        .join(
            candidate_status.selectExpr("showing_id", "present AS is_closed"),
            "showing_id",
        )
        .selectExpr("showing_id", *PAIR_KEYS, "shown_at", "mutual_count", _VERDICT_SQL)
    )


def _join_state_as_of(
    lookups: DataFrame, states: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``present`` from the latest state of each lookup's key at or before ``shown_at``.

    Slicing costs an extra shuffle and a write, so only the timelines of hot keys are sliced.
    Both inputs are read more than once.
    """
    lookup_events = lookups.withColumnRenamed("shown_at", "event_time")
    timeline = lookup_events.unionByName(states, allowMissingColumns=True)
    (hot_keys,) = find_hot_keys(timeline, keys)
    with_length = hot_keys.with_size(timeline, keys, "_length")
    # State rows have a null showing_id, so they sort before lookups with the same timestamp.
    order = ["event_time", "showing_id", "event_id"]
    branches = [Ordered(with_length.where("_length = 0").drop("_length"), keys, order)]
    if hot_keys:
        skewed = materialize(
            with_length.where("_length > 0").drop("_length"), "timeline"
        )
        branches.append(Ordered.in_slices(skewed, keys, order))
    results = (branch.previous(present=col("present")).result() for branch in branches)
    combined = reduce(DataFrame.unionByName, results)
    return combined.where("showing_id IS NOT NULL").fillna(False, ["present"])
