"""Friend-of-friend candidates: path generation, aggregation per pair and ranking per user.

Two-hop paths far outnumber links, so they are not shuffled. Instead, each user's packed friend list
is co-located with those of their friends. Exploding, counting, filtering out existing friends and
ranking then all run within one task.

This would cause skew for users with a very large fan-out ("wide" users). They are handled in a
separate branch, where paths are partially aggregated map-side and then shuffled by pair.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    get,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from mutuals.operators.gathering import gather_candidates
from mutuals.operators.links import PAIR_KEYS
from mutuals.operators.lists import FriendLists
from mutuals.operators.ordered import Limit, rank_with_window, top_n_per_group
from mutuals.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    rows_per_slice,
    repartition_for_fanout,
)
from mutuals.sources.scratch import materialize

# Paths are generated within a task. Roughly this many cost as much as one shuffled row.
PATHS_PER_ROW = 100


def two_hop_paths(lists: FriendLists) -> DataFrame:
    """Return all paths ``user_id`` -> ``via_id`` -> ``candidate_id``.

    Includes paths that end at the user or an existing friend.
    """
    first_hops = lists.edges().withColumnRenamed("friend_id", "via_id")
    paths = lists.send(first_hops, "via_id", _find_hot_intermediates(lists))
    return paths.selectExpr(*lists.owner, "via_id", "friend_id AS candidate_id")


def _find_hot_intermediates(lists: FriendLists) -> HotKeys:
    """Find users with too many followers, or paths (followers * friends), for one task."""
    followers = lists.edges().selectExpr(
        *lists.scope, "friend_id AS user_id", "1L a", "0L b"
    )
    degrees = followers.union(
        lists.blocks.selectExpr(*lists.owner, "0L", "size(friends)")
    )
    cost = F.expr(f"sum(a) * greatest(sum(b) / {PATHS_PER_ROW}, 1) AS work")
    return find_hot_keys(
        degrees.groupBy(*lists.owner).agg(cost), lists.owner, weight=col("work")
    )[0]


def candidate_paths(lists: FriendLists) -> DataFrame:
    """Return two-hop paths, excluding those that end at the user or an existing friend."""
    non_self_paths = two_hop_paths(lists).where("user_id <> candidate_id")
    eligible_paths = non_self_paths.join(lists.pairs(), PAIR_KEYS, "left_anti")
    return eligible_paths.select("user_id", "via_id", "candidate_id")


@dataclass(frozen=True)
class Candidates:
    """One row per user and candidate, split into two branches with disjoint users.

    Attributes:
        owner: The key columns that identify a user.
        ordinary: Pairs for users whose candidates fit in one task, partitioned by user.
        wide: Pairs for high-fan-out users, partitioned by pair; None if there are no such users.
    """

    owner: Sequence[str]
    ordinary: DataFrame
    wide: DataFrame | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Candidates":
        """Apply a transformation that filters pairs or adds columns to both branches."""
        wide = None if self.wide is None else func(self.wide)
        return replace(self, ordinary=func(self.ordinary), wide=wide)

    def ranked(self, n: Limit, *metric_cols: str) -> "Candidates":
        """Add ``rank`` by descending metrics, then ascending id, and keep each user's top ``n``."""
        order = [*map(desc, metric_cols), "candidate_id"]
        wide = (
            None
            if self.wide is None
            else top_n_per_group(self.wide, self.owner, order, n)
        )
        return replace(
            self,
            ordinary=rank_with_window(self.ordinary, self.owner, order, n),
            wide=wide,
        )

    def pairs(self) -> DataFrame:
        """Return the union of both branches."""
        return (
            self.ordinary if self.wide is None else self.ordinary.unionByName(self.wide)
        )

    def top(self, n: Limit, *metric_cols: str) -> DataFrame:
        """Return each user's top ``n`` pairs (all if None), by ``mutual_count`` by default."""
        return self.ranked(n, *(metric_cols or ["mutual_count"])).pairs()


@dataclass(frozen=True)
class Lanes:
    """Routes ``wide`` users, whose fan-out is too large for one task, to a separate branch."""

    owner: Sequence[str]
    wide: HotKeys
    link_count: int

    @classmethod
    def of(
        cls,
        first: FriendLists,
        second: FriendLists,
        excluded: Sequence[FriendLists] = (),
    ) -> "Lanes":
        """Detect wide users from the sizes of their own lists and their friends' in ``second``.

        Each entry of a long list counts as one row, and other paths as ``1 / PATHS_PER_ROW`` rows.
        The latter can only fill a slice for users with more than ``PATHS_PER_ROW`` friends, so the
        size lookup is skipped for all other users.
        """
        owner_keys = first.owner
        friend_keys = [*first.scope, "friend_id"]
        loads = []
        for own_lists in (lists for lists in (first, *excluded) if lists.long):
            loads.append(
                own_lists.blocks.selectExpr(*owner_keys, "size(friends) AS load")
            )
        if second.long:
            loads.append(
                second.long.with_size(first.edges(), friend_keys, "load").where(
                    "load > 0"
                )
            )
        if second.link_count > PATHS_PER_ROW * rows_per_slice(
            first.blocks.sparkSession
        ):
            high_degree_users = first.friend_counts().where(
                col("friend_count") > PATHS_PER_ROW
            )
            sizes = second.friend_counts().withColumn(
                "load", col("friend_count") / PATHS_PER_ROW
            )
            loads.append(
                first.join(
                    materialize(high_degree_users, "well-linked"), "left_semi"
                ).fetch(sizes)
            )
        if not loads:
            return cls(owner_keys, NO_HOT_KEYS, first.link_count)
        all_loads = reduce(
            DataFrame.union, (df.select(*owner_keys, "load") for df in loads)
        )
        return cls(
            owner_keys,
            *find_hot_keys(all_loads, owner_keys, weight=col("load")),
            first.link_count,
        )

    def of_wide_users(self, lists: FriendLists) -> FriendLists:
        """Filter to the lists owned by wide users."""
        with_load = self.wide.with_size(lists.blocks, self.owner, "_load")
        return replace(lists, blocks=with_load.where("_load > 0").drop("_load"))

    def tally(self, candidate_lists: DataFrame, *aggregates: Column) -> Candidates:
        """Explode the ``friends`` arrays and aggregate by user and candidate.

        The aggregates may reference ``position``, the candidate's index in its array.
        """

        def explode_and_aggregate(df: DataFrame) -> DataFrame:
            exploded = df.select(
                "*", posexplode("friends").alias("position", "candidate_id")
            )
            return exploded.groupBy(*self.owner, "candidate_id").agg(*aggregates)

        ordinary, wide = candidate_lists, None
        if self.wide:
            with_load = self.wide.with_size(candidate_lists, self.owner, "_load")
            row_hash = xxhash64(*candidate_lists.columns)
            repartitioned = repartition_for_fanout(
                with_load.where("_load > 0"), row_hash, row_count=self.link_count
            )
            ordinary = with_load.where("_load = 0")
            wide = explode_and_aggregate(repartitioned)
        by_user = repartition_for_fanout(
            ordinary, *self.owner, row_count=self.link_count
        )
        return Candidates(self.owner, explode_and_aggregate(by_user), wide)


def find_candidates(
    first: FriendLists,
    second: FriendLists | None = None,
    *,
    excluded: Sequence[FriendLists] = (),
    sums: Mapping[str, Column] | None = None,
    facts: Mapping[str, Column] | None = None,
) -> Candidates:
    """Aggregate paths with one hop in ``first`` and one in ``second`` (defaults to ``first``).

    Paths are dropped if they end at the user, or at an entry of the user's list in ``first`` or any
    of ``excluded``. Each pair gets ``mutual_count``, its path count, and each expression in ``sums``
    summed over its paths. The expressions may reference ``via_id`` and the extra columns of both
    lists. ``facts`` are similar expressions that are constant per pair and are carried through.
    """
    second, sums, facts = second or first, sums or {}, facts or {}
    owner_keys = first.owner
    first_hops = first.edges().withColumnRenamed("friend_id", "via_id")
    candidate_lists = second.attach(first_hops, "via_id", first.popular)
    candidate_lists = candidate_lists.withColumns({"known": lit(False), **sums})
    for lists in (first, *excluded):
        exclusions = lists.blocks.select(
            *owner_keys, "friends", lit(True).alias("known")
        )
        candidate_lists = candidate_lists.unionByName(
            exclusions, allowMissingColumns=True
        )

    aggregated = Lanes.of(first, second, excluded).tally(
        candidate_lists,
        count("*").alias("mutual_count"),
        bool_or("known").alias("known"),
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(expr).alias(name) for name, expr in facts.items()),
    )
    return aggregated.transform(
        lambda pairs: pairs.where("user_id <> candidate_id AND NOT known").drop("known")
    )


def find_top_candidates_partitioned(
    first: FriendLists, second: FriendLists, n: int
) -> DataFrame:
    """Compute ``find_candidates(first, second).top(n)`` on one network with a smaller shuffle."""
    skew_split = Lanes.of(first, second)
    ordinary = gather_candidates(first, second, skew_split.wide, n)
    if not skew_split.wide:
        return ordinary
    return ordinary.unionByName(
        find_candidates(skew_split.of_wide_users(first), second).top(n)
    )


def find_enriched_candidates(
    lists: FriendLists, people: DataFrame, by_parts: bool = False
) -> Candidates:
    """Return candidates with the attributes in ``people`` added as ``user_*`` and ``candidate_*``.

    ``people`` has one row per ``user_id``. It is joined to the links and embedded in the lists, which
    avoids shuffling the much larger set of pairs by candidate, a skewed key.
    ``by_parts`` enables the compressed list exchange if all columns are 64-bit integers. In that
    case, ranking shuffles the pairs it retains.
    """
    if not by_parts or {dtype for _, dtype in people.dtypes} != {"bigint"}:
        return _enrich_candidates(lists, lists, people)
    skew_split = Lanes.of(lists, lists)
    ordinary = gather_candidates(lists, lists, skew_split.wide, people=people)
    if not skew_split.wide:
        return Candidates(lists.owner, ordinary)
    wide_lists = skew_split.of_wide_users(lists)
    second_hop_lists = lists.join(
        wide_lists.follower_counts().select(*lists.owner), "left_semi"
    )
    return Candidates(
        lists.owner,
        ordinary,
        _enrich_candidates(wide_lists, second_hop_lists, people).pairs(),
    )


def _enrich_candidates(
    first: FriendLists, second: FriendLists, people: DataFrame
) -> Candidates:
    attr_cols = people.drop("user_id").columns
    blocks = (
        second.transform(lambda df: df.withColumn("block", get("friends", 0)))
        .fetch(people, "left")
        .groupBy("user_id", "block")
        .agg(collect_list(struct("friend_id", *attr_cols)).alias("entries"))
        .selectExpr(
            "user_id",
            "entries.friend_id AS friends",
            *(f"entries.{name}" for name in attr_cols),
        )
    )
    first = first.join(
        people.withColumnsRenamed({name: f"user_{name}" for name in attr_cols}), "left"
    )
    attr_exprs = {f"user_{name}": col(f"user_{name}") for name in attr_cols}
    attr_exprs |= {f"candidate_{name}": get(name, "position") for name in attr_cols}
    return find_candidates(
        first, replace(second, blocks=blocks).materialized(), facts=attr_exprs
    )


def count_candidates(lists: FriendLists, enough: int) -> DataFrame:
    """Return ``candidate_count``, capped at ``enough``, for each user with at least one candidate.

    A friend's list contains at most as many non-candidates as the user has friends. Most users have
    a friend whose list exceeds that bound by ``enough``, so their paths are never enumerated.
    """
    bound_checks = (
        lists.fetch(lists.friend_counts())
        .groupBy(*lists.owner)
        .agg(F.max("friend_count").alias("longest_list"))
        .join(lists.friend_counts(), lists.owner)
        .selectExpr(
            *lists.owner, f"longest_list - friend_count >= {enough} AS has_enough"
        )
    )
    bound_checks = materialize(bound_checks, "reach")
    lists_to_count = lists.join(bound_checks.where("NOT has_enough"), "left_semi")
    counts = (
        find_candidates(lists_to_count, lists)
        .pairs()
        .groupBy(*lists.owner)
        .agg(least(count("*"), lit(enough)).alias("candidate_count"))
    )
    return counts.union(
        bound_checks.where("has_enough").select(*lists.owner, lit(enough))
    )
