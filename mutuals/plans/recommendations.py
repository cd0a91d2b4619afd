"""Recommendation queries over the stored link table."""

from pyspark.sql import DataFrame, SparkSession

from mutuals.graph import random_walk, undirected
from mutuals.operators import (
    candidates,
    exposure,
    fallbacks,
    mutual_friends,
    recommend,
    scoring,
)
from mutuals.operators.links import PAIR_KEYS
from mutuals.operators.lists import friend_lists
from mutuals.plans import FULL_LIST, SHORT_LIST
from mutuals.reading import Reading
from mutuals.sources.dataset import read_table, read_tables
from mutuals.sources.scratch import new_scratch_path
from mutuals.sources.stored import publish

MAX_EXPOSURE = 20


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all two-hop paths, including those that end at the user or an existing friend."""
    return candidates.two_hop_paths(
        friend_lists(read_table(spark, data_dir, "friendships"))
    )


def introduction_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each path through a friend to a candidate who is not in the user's friend list."""
    return candidates.candidate_paths(
        friend_lists(read_table(spark, data_dir, "friendships"))
    )


def recommend_top_n(
    spark: SparkSession, data_dir: str, n: int = SHORT_LIST
) -> DataFrame:
    """Return each user's top ``n`` friends of friends by mutual friend count."""
    return recommend.recommend(read_table(spark, data_dir, "friendships"), n)


def recommend_top_n_as_coded(
    spark: SparkSession, data_dir: str, n: int = SHORT_LIST
) -> DataFrame:
    """Return each user's top ``n`` by the legacy metric, the sum of mutual friend ids."""
    return recommend.recommend(
        read_table(spark, data_dir, "friendships"), n, Reading.AS_CODED
    )


def recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full ranked candidate table and read it back."""
    ranked = recommend.recommend(read_table(spark, data_dir, "friendships"), n=None)
    return publish(ranked, new_scratch_path(spark, "all-candidates"))


def recommend_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 by mutual friends, with both profiles and the documented score."""
    links, profiles = read_tables(spark, data_dir, "friendships", "profiles")
    return scoring.score_pairs(recommend.recommend(links, FULL_LIST), profiles)


def recommend_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 by demographic score, breaking ties by mutual friend count."""
    links, profiles = read_tables(spark, data_dir, "friendships", "profiles")
    return recommend.by_probability(links, profiles, FULL_LIST)


def recommend_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 3 with their mutual friends and shared profile attributes."""
    links, profiles = read_tables(spark, data_dir, "friendships", "profiles")
    return recommend.recommend_with_reasons(links, profiles, SHORT_LIST)


def recommend_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 using only two-way friendships."""
    return recommend.recommend_via_two_way_friends(
        read_table(spark, data_dir, "friendships"), FULL_LIST
    )


def recommend_adamic_adar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 by Adamic-Adar index, which upweights low-degree mutual friends."""
    return recommend.recommend_by_adamic_adar(
        read_table(spark, data_dir, "friendships"), FULL_LIST
    )


def recommend_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 by Jaccard similarity, which demotes widely followed accounts."""
    return recommend.recommend_by_jaccard(
        read_table(spark, data_dir, "friendships"), FULL_LIST
    )


def recommend_same_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 among candidates in the same city."""
    links, profiles = read_tables(spark, data_dir, "friendships", "profiles")
    return recommend.recommend_within_city(links, profiles, FULL_LIST)


def recommend_without_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10, excluding anyone they dismissed, removed or were removed by."""
    tables = read_tables(spark, data_dir, "friendships", "shown_pairs", "friend_events")
    return recommend.recommend_excluding_rejected(*tables, FULL_LIST)


def recommend_follow_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 among the followers they do not follow back."""
    return fallbacks.recommend_follow_backs(
        read_table(spark, data_dir, "friendships"), FULL_LIST
    )


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users with no candidates, return the 10 most-followed users in their city."""
    links, profiles = read_tables(spark, data_dir, "friendships", "profiles")
    return fallbacks.cold_start(links, profiles, FULL_LIST)


def recommend_three_hop_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill recommendation lists shorter than 10 with three-hop candidates."""
    return fallbacks.backfill_three_hop(
        read_table(spark, data_dir, "friendships"), FULL_LIST
    )


def recommend_exposure_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 3 of each user's top 10, recommending each candidate to at most 20 users."""
    top_candidates = recommend_top_n(spark, data_dir, FULL_LIST)
    return exposure.cap_exposure(
        top_candidates, per_user=SHORT_LIST, per_candidate=MAX_EXPOSURE
    )


def recommend_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 non-friends by estimated random walk visit frequency."""
    return random_walk.by_random_walk(
        read_table(spark, data_dir, "friendships"), FULL_LIST
    )


def approx_recommend_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 on the undirected graph, exact except for tie-breaking."""
    return undirected.recommend_undirected(
        read_table(spark, data_dir, "friendships"), FULL_LIST
    )


def reciprocal_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of users who appear in each other's top 10."""
    return recommend.find_reciprocal_suggestions(
        recommend_top_n(spark, data_dir, FULL_LIST)
    )


def pair_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shown pair's mutual friend count and whether it can still be recommended."""
    impressions, links = read_tables(spark, data_dir, "shown_pairs", "friendships")
    return mutual_friends.classify_pair_relations(
        impressions.select(*PAIR_KEYS), friend_lists(links)
    )
