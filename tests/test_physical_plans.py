"""Tests for the main jobs' physical plans when tables are too large to broadcast."""

import pytest

from mutuals import recommend, score_pairs
from mutuals.operators import link_events
from mutuals.operators.recommend import by_probability
from mutuals.sources.dataset import read_table, read_tables
from tests.support.frames import settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


RANKINGS = {
    "documented": lambda links, profiles: recommend(links, 3),
    "as_coded": lambda links, profiles: recommend(links, 3, "as_coded"),
    "by_probability": lambda links, profiles: by_probability(links, profiles, 3),
}


@pytest.mark.parametrize("ranking", RANKINGS)
def test_paths_are_counted_and_ranked_without_shuffle(
    spark, data_dirs, plan_of, ranking
):
    tables = read_tables(spark, data_dirs["small"], "friendships", "profiles")
    plan = plan_of(RANKINGS[ranking](*tables))
    plan_after_explode = plan[: plan.index("Generate posexplode")]
    assert (
        "WindowGroupLimit" in plan_after_explode
        and "HashAggregate" in plan_after_explode
    )
    assert "Exchange" not in plan_after_explode


def test_ranking_and_scoring_avoid_python_udfs_and_forced_broadcasts(
    spark, data_dirs, plan_of
):
    links, profiles = read_tables(spark, data_dirs["small"], "friendships", "profiles")
    plan = plan_of(score_pairs(recommend(links, 10), profiles))
    assert not any(
        term in plan for term in ("Python", "Cartesian", "Broadcast", "SinglePartition")
    )


def test_scoring_uses_skew_join_for_hot_candidate_key(spark, data_dirs, plan_of):
    pairs = spark.range(90_000).selectExpr(
        "id AS user_id", "IF(id % 3 = 0, 1, id) AS candidate_id"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
    }
    with settings(spark, skew_conf):
        scored = score_pairs(pairs, read_table(spark, data_dirs["small"], "profiles"))
        scored.toArrow()
    assert "SortMergeJoin(skew=true)" in plan_of(scored)


def test_event_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dirs, plan_of
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        events = read_table(spark, data_dirs["small"], "friend_events")
        plan = plan_of(link_events.to_link_states(events))
    assert "In(kind, [add,remove])" in plan and "received_at" not in plan
