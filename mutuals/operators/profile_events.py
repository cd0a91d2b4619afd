"""Reconstruct profile history from a snapshot and its change feed of upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from mutuals.functions import score
from mutuals.operators.link_events import EVENT_ORDER
from mutuals.operators.links import PAIR_KEYS
from mutuals.operators.ordered import Ordered
from mutuals.operators.scoring import ROLES
from mutuals.sources.dataset import ATTRIBUTES
from mutuals.sources.scratch import materialize

_STATE_COLUMNS = ["present", *ATTRIBUTES]


def is_usable() -> Column:
    """Return a predicate matching upsert and delete events with a non-null ``user_id``."""
    return expr("user_id IS NOT NULL AND kind IN ('upsert', 'delete')")


def is_unusable() -> Column:
    """Return the null-safe negation of ``is_usable``, so a null ``kind`` also matches."""
    return ~is_usable().eqNullSafe(True)


def profile_states(events: DataFrame) -> DataFrame:
    """Convert each valid event to a ``present`` flag and profile attributes (null for deletes)."""
    return events.where(is_usable()).selectExpr(
        "user_id",
        *EVENT_ORDER,
        "kind = 'upsert' AS present",
        *(f"IF(kind = 'upsert', {name}, NULL) AS {name}" for name in ATTRIBUTES),
    )


def latest_profile_states(
    states: DataFrame, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the latest state per user, ordering by event time and then event id by default."""
    latest = F.max(struct(*order, *_STATE_COLUMNS)).alias("latest")
    return states.groupBy("user_id").agg(latest).select("user_id", "latest.*")


def closed_accounts(events: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each user whose latest valid event is a delete."""
    return (
        latest_profile_states(profile_states(events))
        .where("NOT present")
        .select("user_id")
    )


def _build_timeline(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Return each user's states, effective from ``at``. The snapshot's null ``at`` sorts first."""
    changes = (
        profile_states(events)
        .groupBy("user_id", col("event_time").alias("at"))
        .agg(max_by(struct(*_STATE_COLUMNS), "event_id").alias("state"))
    )
    snapshot = profiles.withColumn("present", lit(True))
    return changes.unionByName(
        snapshot.select("user_id", struct(*_STATE_COLUMNS).alias("state")),
        allowMissingColumns=True,
    )


def build_profile_history(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per maximal period a profile existed unchanged.

    ``valid_from`` is null for a version that comes from the snapshot. ``valid_to`` is exclusive,
    and null for the current version.
    """
    timeline = materialize(_build_timeline(profiles, events), "profile-timeline")
    return (
        Ordered.by(timeline, ["user_id"], ["at"])
        .previous(before=col("state"))
        .where(~col("state").eqNullSafe(col("before")))
        .following(valid_to=col("at"))
        .where(col("state.present"))
        .running_sum(version_no=lit(1))
        .result()
        .selectExpr(
            "user_id",
            "CAST(version_no AS INT)",
            *(f"state.{name}" for name in ATTRIBUTES),
            "at AS valid_from",
            "valid_to",
        )
    )


def score_as_of(
    showings: DataFrame, profiles: DataFrame, events: DataFrame
) -> DataFrame:
    """Score each distinct showing using the user and candidate profiles as of ``shown_at``.

    The as-of join unions both sides of each showing into the profile timeline and takes the
    preceding state, so the cost per user is the sum of showings and changes, not their product.
    """
    participants = (
        showings.selectExpr(
            "showing_id",
            "shown_at AS at",
            *(f"{role}_id AS `{role}`" for role in ROLES),
        )
        .distinct()
        .unpivot(["showing_id", "at"], list(ROLES), "role", "user_id")
    )
    timeline = participants.unionByName(
        _build_timeline(profiles, events), allowMissingColumns=True
    )
    # A change has a null showing_id, so it sorts before showings with the same timestamp.
    profiles_as_of = (
        Ordered.by(
            materialize(timeline, "profile-timeline"), ["user_id"], ["at", "showing_id"]
        )
        .previous(profile=col("state"))
        .result()
        .where("role IS NOT NULL")
    )
    columns = {"id": "user_id", **{name: f"profile.{name}" for name in ATTRIBUTES}}
    profile_pairs = profiles_as_of.groupBy("showing_id").agg(
        *(
            expr(f"max({column}) FILTER (WHERE role = '{role}') AS {role}_{name}")
            for role in ROLES
            for name, column in columns.items()
        )
    )
    return profile_pairs.select(
        "showing_id", *PAIR_KEYS, score.probability().alias("probability")
    )
