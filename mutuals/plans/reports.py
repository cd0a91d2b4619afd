"""Data quality reports and evaluation metrics for ranking and scoring."""

from pyspark.sql import DataFrame, SparkSession

from mutuals.operators import audit, evaluation, exposure, link_events, reports
from mutuals.operators.recommend import recommend
from mutuals.plans import FULL_LIST
from mutuals.sources.dataset import read_table, read_tables
from mutuals.sources.scratch import new_scratch_path
from mutuals.sources.stored import publish


def graph_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality and reciprocity metrics for the friendships table."""
    return reports.graph_quality(
        *read_tables(spark, data_dir, "friendships", "profiles")
    )


def user_degrees_and_path_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friends, followers and two-hop paths per user to identify hubs that cause skew."""
    return reports.degrees_and_path_load(read_table(spark, data_dir, "friendships"))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of friend counts, per city and overall."""
    return reports.degree_quantiles(
        *read_tables(spark, data_dir, "friendships", "profiles")
    )


def rule_homophily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scoring rule's match rate between friends and random user pairs."""
    return reports.homophily(*read_tables(spark, data_dir, "friendships", "profiles"))


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recommendation coverage (full, partial or empty lists) by city and age group."""
    return reports.coverage(
        *read_tables(spark, data_dir, "friendships", "profiles"), FULL_LIST
    )


def candidate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of top-10 recommendations across candidates."""
    return exposure.exposure_curve(
        recommend(read_table(spark, data_dir, "friendships"), FULL_LIST)
    )


def ranking_readings_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's top 10 under the legacy and documented ranking rules."""
    return evaluation.compare_readings(
        read_table(spark, data_dir, "friendships"), FULL_LIST
    )


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@k and recall@k (k = 1 to 10) for both rankings against later add events."""
    links, events = read_tables(spark, data_dir, "friendships", "friend_events")
    return evaluation.backtest(links, events, FULL_LIST)


def closure_rate_by_mutual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of candidates later added as friends, by mutual friend count."""
    return evaluation.closure_rates(
        *read_tables(spark, data_dir, "friendships", "friend_events")
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed acceptance rate for each score."""
    return evaluation.calibration(
        *read_tables(spark, data_dir, "shown_pairs", "profiles")
    )


def daily_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links added and removed per day to gauge how quickly stored suggestions go stale."""
    return link_events.daily_growth(
        *read_tables(spark, data_dir, "friendships", "friend_events")
    )


def audit_shown_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each impression's eligibility against the graph as of the time it was shown."""
    table_names = ("shown_pairs", "friendships", "friend_events", "profile_events")
    audit_results = audit.audit_impressions(*read_tables(spark, data_dir, *table_names))
    return publish(audit_results, new_scratch_path(spark, "verdicts"))
