"""Rule-based demographic scoring of user-candidate pairs, with manually chosen weights.

Every expression reads the ``user_*`` and ``candidate_*`` columns added by
``operators.scoring.attach_profiles``. Null attributes are treated as non-matches, so conditions
and score terms are never null.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_subtract,
    when,
)

from mutuals.reading import Reading

# Each rule's contribution to the score, in tenths.
SAME_GENDER_WEIGHT = 3
OTHER_GENDER_WEIGHT = 1
CLOSE_AGE_WEIGHT = 4
NEAR_AGE_WEIGHT = 2
FAR_AGE_WEIGHT = -2
SAME_CITY_WEIGHT = 5
BOTH_EDUCATED_WEIGHT = 3
ONE_EDUCATED_WEIGHT = 1

# Age gap thresholds, in years, and the code for higher education.
CLOSE_AGE_GAP = 5
NEAR_AGE_GAP = 10
HIGHER_EDUCATION = 1

_MAX_AGE_GAP = 2**63 - 1


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def same(attribute: str) -> Column:
    """Check whether the user and candidate have the same non-null value for an attribute."""
    return _null_to_false(col(f"user_{attribute}") == col(f"candidate_{attribute}"))


def age_gap() -> Column:
    """Return the absolute age difference in years, capped on overflow and null if either age is null."""
    ages = col("user_age"), col("candidate_age")
    gap = coalesce(try_subtract(greatest(*ages), least(*ages)), lit(_MAX_AGE_GAP))
    return when(ages[0].isNotNull() & ages[1].isNotNull(), gap)


def higher_education_count() -> Column:
    """Count how many users in the pair are known to have higher education."""
    user_educated, candidate_educated = (
        col(column).eqNullSafe(HIGHER_EDUCATION).cast("int")
        for column in ("user_education", "candidate_education")
    )
    return user_educated + candidate_educated


def rule_flags() -> dict[str, Column]:
    """Return a boolean column for each documented rule, keyed by rule name."""
    gap = age_gap()
    educated_count = higher_education_count()
    return {
        "same_gender": same("gender"),
        "age_gap_under_5": _null_to_false(gap < CLOSE_AGE_GAP),
        "age_gap_5_to_10": _null_to_false(gap.between(CLOSE_AGE_GAP, NEAR_AGE_GAP)),
        "age_gap_over_10": _null_to_false(gap > NEAR_AGE_GAP),
        "same_city": same("city"),
        "both_educated": educated_count == 2,
        "one_educated": educated_count == 1,
    }


def _score_terms_in_tenths(reading: Reading) -> dict[str, Column]:
    gap = age_gap()
    educated_count = higher_education_count()
    if reading is Reading.AS_CODED:
        gender_matches = col("user_age") == col("candidate_gender")
        is_near_age = gap < NEAR_AGE_GAP
    else:
        gender_matches = same("gender")
        is_near_age = gap <= NEAR_AGE_GAP
    return {
        "gender": when(gender_matches, SAME_GENDER_WEIGHT).otherwise(
            OTHER_GENDER_WEIGHT
        ),
        "age": (
            when(gap.isNull(), 0)
            .when(gap < CLOSE_AGE_GAP, CLOSE_AGE_WEIGHT)
            .when(is_near_age, NEAR_AGE_WEIGHT)
            .otherwise(FAR_AGE_WEIGHT)
        ),
        "city": when(same("city"), SAME_CITY_WEIGHT).otherwise(0),
        "education": (
            when(educated_count == 2, BOTH_EDUCATED_WEIGHT)
            .when(educated_count == 1, ONE_EDUCATED_WEIGHT)
            .otherwise(0)
        ),
    }


def terms(reading: Reading | str = Reading.DOCUMENTED) -> dict[str, Column]:
    """Return the gender, age, city and education score terms in summation order."""
    return {
        name: tenths / 10
        for name, tenths in _score_terms_in_tenths(Reading(reading)).items()
    }


def _clamped_sum(score_terms: dict[str, Column], upper_bound: int | float) -> Column:
    total = reduce(operator.add, score_terms.values())
    return least(greatest(total, lit(0)), lit(upper_bound))


def score_tenths() -> Column:
    """Return the documented score as an integer from 0 to 10."""
    return _clamped_sum(_score_terms_in_tenths(Reading.DOCUMENTED), 10)


def probability(reading: Reading | str = Reading.DOCUMENTED) -> Column:
    """Return the score in the range 0 to 1.

    The documented score is summed in integer tenths, so it needs no rounding. The legacy score sums
    doubles because it must reproduce the original floating-point error (0.30000000000000004).
    """
    if Reading(reading) is Reading.AS_CODED:
        return _clamped_sum(terms(Reading.AS_CODED), 1.0)
    return score_tenths() / 10
