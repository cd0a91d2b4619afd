"""Join profiles to user-candidate pairs and score the pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mutuals.functions import score
from mutuals.operators.links import PAIR_KEYS
from mutuals.reading import Reading
from mutuals.sources.dataset import ATTRIBUTES

ROLES = ("user", "candidate")


def attach_user_attributes(
    pairs: DataFrame, users: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each non-key column of ``users`` twice, as ``user_*`` and as ``candidate_*``.

    ``users`` grows with the network, so no broadcast is forced. The join on the candidate
    reshuffles both sides, which lets adaptive query execution (AQE) split the skewed partition of
    an account that is recommended to every user.
    """
    attribute_cols = users.drop(*scope, "user_id").columns
    prefixed_cols = [f"{role}_{name}" for role in ROLES for name in attribute_cols]
    enriched = base_pairs = pairs.drop(*prefixed_cols)
    for role in ROLES:
        role_attributes = users.selectExpr(
            *scope,
            f"user_id AS {role}_id",
            *(f"{name} AS {role}_{name}" for name in attribute_cols),
        )
        enriched = enriched.join(role_attributes, [*scope, f"{role}_id"], "left")
    return enriched.select(base_pairs["*"], *prefixed_cols)


def attach_profiles(
    pairs: DataFrame, profiles: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the four profile attributes of the user and candidate, or nulls for a missing profile.

    Profiles are not deduplicated, so a pair is repeated for each matching profile row.
    """
    return attach_user_attributes(
        pairs, profiles.select(*scope, "user_id", *ATTRIBUTES), scope
    )


def score_pairs(
    pairs: DataFrame,
    profiles: DataFrame,
    reading: Reading | str = Reading.DOCUMENTED,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add both profiles and a ``probability`` to any table of ``user_id`` and ``candidate_id``."""
    enriched = attach_profiles(pairs, profiles, scope)
    return enriched.withColumn("probability", score.probability(reading))


def explain_scores(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each distinct pair's four score terms and total under documented and legacy rules."""
    documented = score.terms(Reading.DOCUMENTED)
    as_coded = score.terms(Reading.AS_CODED)
    return attach_profiles(
        pairs.select(*PAIR_KEYS).dropna().distinct(), profiles
    ).select(
        *PAIR_KEYS,
        documented["gender"].alias("gender_term"),
        as_coded["gender"].alias("gender_term_as_coded"),
        documented["age"].alias("age_term"),
        as_coded["age"].alias("age_term_as_coded"),
        documented["city"].alias("city_term"),
        documented["education"].alias("education_term"),
        score.probability(Reading.DOCUMENTED).alias("probability"),
        score.probability(Reading.AS_CODED).alias("probability_as_coded"),
    )
