"""Hot keys are detected and split across partitions without changing results."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from mutuals.operators import skew
from mutuals.operators.candidates import find_candidates, two_hop_paths
from mutuals.operators.lists import friend_lists
from mutuals.operators.mutual_friends import with_mutual_count
from mutuals.operators.ordered import Ordered, top_n_per_group
from tests.support import brute_force
from tests.support.frames import frame, links_frame, rows_of, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def make_skewed_df(spark, value_col):
    """Build 60 rows with key 0, 20 with a null key and one for each of 20 other keys."""
    keys = [0] * 60 + [None] * 20 + list(range(1, 21))
    return frame(
        spark, f"key BIGINT, {value_col} INT", [(key, i) for i, key in enumerate(keys)]
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in rows_of(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_hot_key_size_estimates_are_within_tolerance(spark):
    df = spark.range(600_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    by_key, by_id = skew.find_hot_keys(df, ["key"], ["id"])
    assert (
        list(by_key.sizes.values()) == [pytest.approx(200_000, rel=0.1)] and not by_id
    )


def test_hot_key_beyond_inline_limit_is_salted(spark, tiny_slices):
    hottest_df = spark.range(skew.MAX_INLINE_HOT_KEYS * 200).selectExpr(
        "id div 200 AS key", "id"
    )
    df = hottest_df.union(spark.range(190).selectExpr("-1L", "id"))
    lookup_df = spark.range(-2, skew.MAX_INLINE_HOT_KEYS).selectExpr(
        "id AS key", "-id AS name"
    )
    with settings(spark, NO_BROADCAST_CONF | MANY_PARTITIONS_CONF):
        (hot,) = skew.find_hot_keys(df, ["key"])
        joined_df = skew.skew_join(df, lookup_df, ["key"], left_hot=hot)
        assert (
            set(hot.sizes.values()) == {200}
            and len(hot.sizes) == skew.MAX_INLINE_HOT_KEYS
        )
        assert largest_partition_fraction(joined_df.where("key = -1")) < 0.3
        assert joined_df.where("name = -key").count() == df.count()


def test_two_hop_fan_out_is_distributed_for_source_and_intermediate_users(spark):
    """No single list or account is hot: 400 friends list 200 users each, with 500-row slices."""
    second_hop = spark.range(80_000).selectExpr(
        "1 + id div 200 AS user_id", "-1 - id AS friend_id"
    )
    links = second_hop.union(
        spark.range(1, 401).selectExpr("stack(2, 0L, id, 1000 + id, 0L)")
    )
    with settings(
        spark,
        NO_BROADCAST_CONF | MANY_PARTITIONS_CONF | {skew.ROWS_PER_SLICE_SETTING: 500},
    ):
        lists = replace(
            friend_lists(links), long=skew.NO_HOT_KEYS, popular=skew.NO_HOT_KEYS
        )
        candidates = find_candidates(lists).transform(
            lambda pairs: pairs.where("user_id = 0")
        )
        assert largest_partition_fraction(candidates.pairs()) < 0.1
        assert rows_of(candidates.top(2)) == [(0, -80_000, 1, 1), (0, -79_999, 1, 2)]
        paths_via_hub = two_hop_paths(lists).where("via_id = 0")
        assert largest_partition_fraction(paths_via_hub) < 0.6
        assert paths_via_hub.count() == 400 * 400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    left_df = make_skewed_df(spark, "a")
    right_df = make_skewed_df(spark, "b").where("b < 90")
    (hot,) = skew.find_hot_keys(left_df, ["key"])
    right_hot = hot if how == "inner" else skew.NO_HOT_KEYS
    salted_df = skew.skew_join(
        left_df, right_df, ["key"], how, left_hot=hot, right_hot=right_hot
    )
    assert hot and rows_of(salted_df) == rows_of(left_df.join(right_df, "key", how))


def test_hot_key_on_both_join_sides_is_spread_across_partitions(spark, tiny_slices):
    with settings(spark, NO_BROADCAST_CONF | MANY_PARTITIONS_CONF):
        left_df = make_skewed_df(spark, "a")
        right_df = make_skewed_df(spark, "b")
        (hot,) = skew.find_hot_keys(left_df, ["key"])
        joined_df = skew.skew_join(
            left_df, right_df, ["key"], left_hot=hot, right_hot=hot
        )
        assert largest_partition_fraction(joined_df) < 0.25


def test_mismatched_join_key_types_are_rejected(spark, tiny_slices):
    left_df = make_skewed_df(spark, "a")
    with pytest.raises(TypeError):
        skew.lookup_join(left_df, left_df.selectExpr("int(key) AS key"), ["key"])


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_scans_match_unsliced_windows(spark, keys):
    df = make_skewed_df(spark, "place").withColumn(
        "rare", expr("IF(place % 25 = 3, place, NULL)")
    )

    def run_scans(ordered):
        with_neighbours = ordered.previous(before=col("rare")).following(
            after=col("rare")
        )
        filtered = with_neighbours.where(col("place") % 7 > 0)
        return rows_of(filtered.running_sum(total=col("place")).result())

    with settings(spark, MANY_PARTITIONS_CONF):
        sliced = Ordered.in_slices(df, keys, [desc("place")])
    assert sliced.rows.where("key = 0").select("_slice").distinct().count() > 5
    assert run_scans(sliced) == run_scans(Ordered(df, keys, [desc("place")]))


def test_no_task_scans_more_than_one_slice(spark):
    df = spark.range(3_200).withColumn("key", col("id") % 3)
    with settings(spark, MANY_PARTITIONS_CONF):
        scanned_df = (
            Ordered.in_slices(df, ["key"], ["id"]).running_sum(place=lit(1)).rows
        )
        assignments = rows_of(
            scanned_df.select("_slice", spark_partition_id(), "place")
        )
    assert {row[:2] for row in assignments} == {
        (slice_id, slice_id) for slice_id in range(16)
    }


def test_large_top_n_is_ranked_across_slices(spark):
    df = spark.range(3_000).withColumn("key", lit(1))
    with settings(spark, MANY_PARTITIONS_CONF):
        top_rows = rows_of(top_n_per_group(df, ["key"], ["id"], 2_000))
    assert top_rows == [(i, 1, i + 1) for i in range(2_000)]


def test_high_out_degree_user_and_follower_are_spread_across_partitions(
    spark, tiny_slices
):
    rng = random.Random(0)
    friends = {user: set(rng.sample(range(1000, 3000), 2)) for user in range(2, 600)}
    friends |= {0: set(range(2, 600)), 1: {0}}
    with settings(spark, NO_BROADCAST_CONF | MANY_PARTITIONS_CONF):
        lists = friend_lists(links_frame(spark, friends))
        candidates = find_candidates(lists)
        assert lists.blocks.agg(F.max(F.size("friends"))).first()[0] <= 12
        for user in (0, 1):
            assert (
                largest_partition_fraction(
                    candidates.pairs().where(col("user_id") == user)
                )
                < 0.25
            )
        assert rows_of(candidates.top(None)) == brute_force.suggestions(friends, None)


def test_mutual_count_does_not_rescan_hot_user_list_per_pair(spark):
    links = spark.range(1, 5_001).selectExpr(
        "stack(2, 0L, id, id, -id) AS (user_id, friend_id)"
    )
    pairs = spark.range(1_000_000).selectExpr(
        "0L AS user_id", "-(id DIV 2) AS candidate_id", "id"
    )
    counts_df = with_mutual_count(pairs, friend_lists(links))
    assert rows_of(counts_df.groupBy("mutual_count").count()) == [
        (0, 990_000),
        (1, 10_000),
    ]
