"""Boundary-value tests for the demographic score."""

from itertools import product

from pyspark.sql.functions import lit

from mutuals import Reading, format_results, score_pairs
from tests.support.awkward import LARGEST, SMALLEST
from tests.support.frames import frame, rows_of

PAIR_SCHEMA = "user_id BIGINT, candidate_id BIGINT"

# Two (gender, age, city, education) profiles, then the expected legacy and documented scores.
BOUNDARY_CASES = [
    ((0, 30, 1, 0), (0, 34, 2, 0), 0.5, 0.7),
    ((0, 30, 1, 0), (1, 35, 2, 0), 0.30000000000000004, 0.3),
    ((0, 30, 1, 0), (1, 39, 2, 0), 0.30000000000000004, 0.3),
    ((0, 30, 1, 0), (1, 40, 2, 0), 0.0, 0.3),
    ((0, 30, 1, 0), (1, 41, 2, 0), 0.0, 0.0),
    ((1, 30, 1, 1), (1, 30, 1, 1), 1.0, 1.0),
    ((0, 1, 1, 0), (1, 50, 2, 0), 0.09999999999999998, 0.0),
    ((0, 30, 1, 1), (1, 30, 2, 1), 0.8, 0.8),
    ((0, 30, 1, 2), (1, 30, 2, 2), 0.5, 0.5),
    ((0, LARGEST, 1, 0), (0, SMALLEST, 1, 0), 0.4, 0.6),
    ((None, None, None, None), (None, None, None, None), 0.1, 0.1),
    ((0, 30, 1, 1), None, 0.2, 0.2),
    (None, None, 0.1, 0.1),
]


def scored(spark, cases, reading):
    """Score the profiles in case i as users 2i and 2i + 1; None means a missing profile."""
    values = [profile for case in cases for profile in case[:2]]
    profiles = frame(
        spark, "profiles", [(i, *p) for i, p in enumerate(values) if p is not None]
    )
    pairs = frame(spark, PAIR_SCHEMA, [(2 * i, 2 * i + 1) for i in range(len(cases))])
    return score_pairs(pairs, profiles, reading)


def test_legacy_scores(spark):
    scores = [
        row[-1] for row in rows_of(scored(spark, BOUNDARY_CASES, Reading.AS_CODED))
    ]
    assert scores == [case[2] for case in BOUNDARY_CASES]


def test_documented_scores(spark):
    scores = [
        row[-1] for row in rows_of(scored(spark, BOUNDARY_CASES, Reading.DOCUMENTED))
    ]
    assert scores == [case[3] for case in BOUNDARY_CASES]


def test_legacy_scores_use_shortest_round_trip_format(spark):
    cases = [
        ((0, 1, 1, user_education), (gender, age, city, education))
        for gender, age, city, (user_education, education) in product(
            [0, 1], [1, 8, 30, None], [1, 2], [(0, 0), (0, 1), (1, 1)]
        )
    ]
    lines = rows_of(format_results(scored(spark, cases, Reading.AS_CODED)))
    assert [row[-1] for row in lines] == [
        f"{row[0]} {row[1]}, {row[-2]!r}" for row in lines
    ]


def test_extra_columns_are_preserved_and_duplicate_profiles_fan_out(spark):
    pairs = frame(spark, f"note STRING, {PAIR_SCHEMA}", [("kept", 1, 2)])
    profiles = frame(spark, "profiles", [(1, 0, 20, 1, 0)] * 2 + [(2, 0, 20, 2, 0)] * 3)
    expected = ("kept", 1, 2, 0, 20, 1, 0, 0, 20, 2, 0, 0.7)
    assert rows_of(score_pairs(pairs, profiles)) == [expected] * 6


def test_rescoring_handles_existing_columns_and_special_character_names(spark):
    scored_df = scored(spark, BOUNDARY_CASES[:1], Reading.DOCUMENTED).withColumn(
        "a.b c", lit(1)
    )
    rescored_df = score_pairs(scored_df, frame(spark, "profiles", []))
    assert sorted(rescored_df.columns) == sorted(scored_df.columns)
    assert rescored_df.first().probability == 0.1
