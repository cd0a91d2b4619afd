"""Impute missing or implausible ages from the ages of a user's graph neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    median,
)

from mutuals.learning.linear import Features, fit_least_squares
from mutuals.operators.links import (
    LINK_KEYS,
    to_bidirectional_links,
    filter_valid_links,
)
from mutuals.operators.skew import lookup_join
from mutuals.sources.scratch import materialize

YOUNGEST, OLDEST = 14, 100

# Fallback prediction when there are no valid ages to train on.
_PRIOR_AGE = 35


def age_features() -> Features:
    """Return the age features, with median and mean neighbour age weighted by sample size."""
    confidence = expr("coalesce(known_ages / (known_ages + 1), 0)")
    return {
        "confidence": confidence,
        "median_age": confidence * coalesce("median_age", lit(0)),
        "mean_age": confidence * coalesce("mean_age", lit(0)),
        "educated": col("education").eqNullSafe(1),
    }


def predict_ages(
    profiles: DataFrame, links: DataFrame, is_test: Column, model_path: str
) -> DataFrame:
    """Predict ages for users without a valid age and for held-out users matching ``is_test``.

    Held-out ages are excluded from both labels and features. Links count in both directions, so
    a confirmed friend has twice the weight of a one-way link. Saves the fitted model.
    """
    has_valid_age = expr(f"(age BETWEEN {YOUNGEST} AND {OLDEST}) IS TRUE")
    is_train = has_valid_age & ~is_test
    ages = profiles.where(is_train).selectExpr("user_id AS friend_id", "age")
    contacts = to_bidirectional_links(
        materialize(filter_valid_links(links).distinct(), "edges"), LINK_KEYS
    )
    neighbour_stats = (
        lookup_join(contacts, ages, ["friend_id"])
        .groupBy("user_id")
        .agg(
            count("*").alias("known_ages"),
            median("age").alias("median_age"),
            avg("age").alias("mean_age"),
        )
    )
    users = materialize(profiles.join(neighbour_stats, "user_id", "left"), "people")
    features = age_features()
    model = fit_least_squares(
        users.where(is_train), features, col("age"), prior=_PRIOR_AGE
    )
    model.save(profiles.sparkSession, model_path)

    predicted = least(greatest(model.value(features), lit(YOUNGEST)), lit(OLDEST))
    return users.where(~is_train).select(
        "user_id",
        has_valid_age.alias("held_out"),
        col("age").alias("stated_age"),
        predicted.alias("predicted_age"),
    )
