"""Exact top-N candidates per user, without cross joining a hub's followers and friends.

An account with a million friends and a million followers lies on 10**12 paths. However, users who
follow the same hubs reach the same candidates through them, so those candidates are aggregated once
into a shared pool. A user's top candidates then come from two small sets: candidates reached through
non-hub friends, with their pool totals added, and the top remaining candidates in the pool.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from mutuals.operators.candidates import (
    find_candidates,
    find_top_candidates_partitioned,
)
from mutuals.operators.lists import FriendLists
from mutuals.operators.ordered import Limit, top_n_per_group
from mutuals.operators.pools import select_pool_candidates
from mutuals.sources.scratch import materialize, materialize_with_count

# Pooling adds shuffles of all non-hub pairs, so it is only worthwhile for hubs that exceed this
# many paths per link in the whole graph.
PATHS_PER_LINK = 32


def find_top_candidates(
    first: FriendLists,
    n: Limit,
    second: FriendLists | None = None,
    *,
    excluded: Sequence[FriendLists] = (),
    sums: Mapping[str, Column] | None = None,
    by: str = "mutual_count",
    by_parts: bool = False,
) -> DataFrame:
    """Return the same rows as ``find_candidates(...).top(n, by)``, pooling dominant hubs.

    ``by`` must be ``mutual_count`` or a key of ``sums``. ``by_parts`` enables the compressed list
    exchange, which only applies to plain counts on a single network.
    """
    second, sums = second or first, dict(sums or {})
    hubs = None if n is None else _find_dominant_hubs(first, second)
    if hubs is None:
        if by_parts and isinstance(n, int) and not (first.scope or excluded or sums):
            return find_top_candidates_partitioned(first, second, n)
        return find_candidates(first, second, excluded=excluded, sums=sums).top(n, by)

    owner_keys = first.owner
    pool_keys = [*first.scope, "pool"]
    metric_cols = ["mutual_count", *sums]
    non_hub_lists = second.join(hubs, "left_anti")
    non_hub_pairs = materialize(
        find_candidates(first, non_hub_lists, excluded=excluded, sums=sums).pairs(),
        "near",
    )
    memberships, pool_candidates = _pools(first, second, hubs, sums)

    pool_totals = pool_candidates.select(
        *pool_keys, "candidate_id", struct(*metric_cols).alias("share")
    )
    with_pool_totals = (
        non_hub_pairs.join(memberships, owner_keys, "left")
        .join(pool_totals, [*pool_keys, "candidate_id"], "left")
        .withColumns(
            {name: col(name) + zeroifnull(f"share.{name}") for name in metric_cols}
        )
    )
    excluded_pairs = non_hub_pairs.drop(*metric_cols)
    for lists in (first, *excluded):
        excluded_pairs = excluded_pairs.union(lists.pairs())
    pool_pairs = select_pool_candidates(
        memberships, pool_candidates, pool_keys, by, excluded_pairs, n
    )
    candidates = with_pool_totals.select(non_hub_pairs.columns).union(
        pool_pairs.select(non_hub_pairs.columns)
    )
    return top_n_per_group(candidates, owner_keys, [desc(by), "candidate_id"], n)


def _find_dominant_hubs(first: FriendLists, second: FriendLists) -> DataFrame | None:
    """Return the hubs worth pooling, or None. There are fewer than sqrt(link count) of them."""
    owner_keys = first.owner
    threshold = PATHS_PER_LINK * max(first.link_count, second.link_count)
    if not second.long and second.peak_load <= threshold:
        return None
    degrees = first.follower_counts().join(second.friend_counts(), owner_keys)
    above_threshold = degrees.where(
        f"double(follower_count) * friend_count > {threshold}"
    ).select(*owner_keys)
    hubs, hub_count = materialize_with_count(above_threshold, "pooled-hubs")
    return hubs if hub_count else None


def _pools(
    first: FriendLists, second: FriendLists, hubs: DataFrame, sums: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return each hub follower's ``pool`` assignment and each pool's aggregates per candidate."""
    owner_keys, scope = first.owner, first.scope
    hub_edges = first.fetch(hubs, "left_semi").withColumnRenamed("friend_id", "via_id")
    edge_struct = struct(*hub_edges.drop(*owner_keys).columns)
    memberships = materialize(
        hub_edges.groupBy(*owner_keys)
        .agg(sort_array(collect_list(edge_struct)).alias("steps"))
        .withColumn("pool", xxhash64("steps")),
        "pool-users",
    )
    pools = (
        memberships.drop("user_id").distinct().select(*scope, "pool", inline("steps"))
    )
    pool_candidates = (
        second.send(pools, "via_id")
        .groupBy(*scope, "pool", col("friend_id").alias("candidate_id"))
        .agg(
            count("*").alias("mutual_count"),
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
        )
    )
    return memberships.drop("steps"), materialize(pool_candidates, "pool-offers")
