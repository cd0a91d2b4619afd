"""Tests that hubs with high in- and out-degree are pooled without changing recommendations."""

import random
import threading

import pytest
from pyspark.sql.functions import col

from mutuals import recommend
from mutuals.operators import best
from mutuals.plans import recommendations, recommendations_sql
from tests.support import awkward, brute_force
from tests.support.frames import (
    assert_same_table,
    frame,
    rows_of,
    run_sql,
    write_dataset,
)


def links_around_hubs():
    """Build a graph with three overlapping hubs, negative IDs, duplicate links and pendant paths."""
    rng, users = random.Random(3), range(-40, 80)
    links = [tuple(rng.choices(users, k=2)) for _ in range(200)]
    for hub in (-5, 7, 60):
        links += [(hub, user) for user in rng.choices(users, k=110)]
        links += [(user, hub) for user in rng.choices(users, k=110)]
    for pendant in range(1000, 1120, 2):
        links += [
            (pendant, pendant + 1),
            (pendant + 1, 7),
            (pendant + 1, rng.choice([-5, 60])),
        ]
    return links


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {**awkward.build_tables(), "friendships": links_around_hubs()}
    tables["profiles"] = [
        (user, 0, 30, int(user % 9 == 0), 0) for user in range(-40, 80)
    ]
    return write_dataset(tmp_path_factory.mktemp("hubs"), tables)


@pytest.fixture
def pooled_hubs(monkeypatch, tiny_slices):
    """Lower the pooling threshold for small graphs and record the test's pooled hub counts."""
    hub_counts, original_pools = [], best._pools

    def spy_pools(first, second, hubs, sums):
        if threading.current_thread() is threading.main_thread():
            hub_counts.append(hubs.count())
        return original_pools(first, second, hubs, sums)

    monkeypatch.setattr(best, "PATHS_PER_LINK", 2)
    monkeypatch.setattr(best, "_pools", spy_pools)
    return hub_counts


@pytest.mark.parametrize(
    "name",
    [
        "recommend_top_n_as_coded",
        "recommend_adamic_adar",
        "recommend_two_way",
        "recommend_same_city",
        "recommend_three_hop_fill",
    ],
)
def test_pooled_rankings_match_reference_sql(spark, data_dir, pooled_hubs, name):
    expected = run_sql(data_dir, getattr(recommendations_sql, name.upper()))
    assert_same_table(
        getattr(recommendations, name)(spark, data_dir).toArrow(), expected
    )
    assert len(pooled_hubs) == 1 and pooled_hubs[0] >= 2


def test_pooling_respects_per_network_limit(spark, pooled_hubs):
    links = links_around_hubs()
    limits = (2, 2**31 - 1)
    rows = [(n, *link) for n in limits for link in links]
    networks = frame(spark, "n INT, user_id BIGINT, friend_id BIGINT", rows)
    assert rows_of(recommend(networks, col("n"), scope=["n"])) == [
        (n, *suggestion)
        for n in limits
        for suggestion in brute_force.suggestions(brute_force.friend_sets(links), n)
    ]
    assert len(pooled_hubs) == 1 and pooled_hubs[0] >= 2


def test_scales_to_star_graph_with_ten_billion_paths(spark):
    star = spark.range(1, 100_001).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (user_id, friend_id)"
    )
    suggestion_counts = recommend(star, 2).groupBy("candidate_id", "rank").count()
    assert rows_of(suggestion_counts) == [
        (1, 1, 99_999),
        (2, 1, 1),
        (2, 2, 99_998),
        (3, 2, 2),
    ]


def test_pooled_hub_count_is_not_capped(spark, pooled_hubs):
    star_edges = [(hub, 100 * hub + leaf) for hub in range(1, 16) for leaf in range(70)]
    links = star_edges + [(leaf, hub) for hub, leaf in star_edges]
    expected = brute_force.suggestions(brute_force.friend_sets(links), 2)
    assert rows_of(recommend(frame(spark, "friendships", links), 2)) == expected
    assert pooled_hubs == [15]
