"""Demographic scoring queries for recommendation impressions."""

from pyspark.sql import DataFrame, SparkSession

from mutuals.operators import profile_events, scoring
from mutuals.reading import Reading
from mutuals.sources.dataset import read_tables


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each impression with both profiles and the score under the documented rules."""
    return scoring.score_pairs(*read_tables(spark, data_dir, "shown_pairs", "profiles"))


def score_pairs_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each impression with both profiles and the unrounded legacy score."""
    impressions, profiles = read_tables(spark, data_dir, "shown_pairs", "profiles")
    return scoring.score_pairs(impressions, profiles, Reading.AS_CODED)


def score_terms_both_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each shown pair's score by term under both rule sets."""
    return scoring.explain_scores(
        *read_tables(spark, data_dir, "shown_pairs", "profiles")
    )


def score_pairs_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each impression with point-in-time profiles to avoid leakage from later updates."""
    tables = read_tables(spark, data_dir, "shown_pairs", "profiles", "profile_events")
    return profile_events.score_as_of(*tables)
