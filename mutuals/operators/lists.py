"""Adjacency lists stored as arrays: the graph representation used by every traversal.

Joins and shuffles move one array per list instead of one row per link, and the arrays are only
exploded where their elements are aggregated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    zeroifnull,
)

from mutuals.operators.links import (
    to_bidirectional_links,
    links_of,
    two_way_ties,
    filter_valid_links,
)
from mutuals.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    rows_per_slice,
    skew_join,
    repartition_for_fanout,
)
from mutuals.sources.scratch import materialize, materialize_with_metrics

BLOCK_SIZE = 1_000


@dataclass(frozen=True)
class FriendLists:
    """Deduplicated links stored as rows of ``user_id`` and a bounded-length ``friends`` array.

    Attributes:
        blocks: One row per list, or several rows for a long list.
        scope: Columns that identify the network when one table holds several.
        long: Hot keys for users whose lists are too long for one task.
        popular: Hot keys for ids with too many followers for one task.
        link_count: Number of links when the blocks were last materialized.
        peak_load: Estimated number of two-hop paths through the heaviest block of a popular id.
    """

    blocks: DataFrame
    scope: Sequence[str]
    long: HotKeys
    popular: HotKeys
    link_count: int = 0
    peak_load: int = 0

    @classmethod
    def pack(
        cls,
        links: DataFrame,
        scope: Sequence[str] = (),
        count_copies: bool = False,
        settle: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "FriendLists":
        """Build adjacency lists, scanning ``links`` once to find hot keys and once to group them.

        Extra columns are kept on the blocks and act as grouping keys. ``count_copies`` adds one
        such column, ``copies``: the number of times each link in the block occurs in the input.
        ``settle`` resolves each link to at most one row when its rows are not exact duplicates.
        """
        owner_keys = [*scope, "user_id"]
        hot_users, hot_friends, table_stats = find_hot_keys(
            links, owner_keys, [*scope, "friend_id"], []
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            if settle:
                return settle(df)
            if count_copies:
                return df.groupBy(*df.columns).agg(count("*").alias("copies"))
            return df.distinct()

        if hot_users:
            block_size = min(BLOCK_SIZE, rows_per_slice(links.sparkSession))
            row_number = F.row_number().over(
                Window.partitionBy(*owner_keys, "_slice").orderBy("friend_id")
            )
            edges = hot_users.with_one_slice(
                deduplicate(links), owner_keys, ["friend_id"]
            )
            edges = repartition_for_fanout(
                edges, *owner_keys, "_slice", row_count=table_stats.row_count
            )
            edges = edges.withColumn("_block", ceil(row_number / block_size))
        else:
            # No user is a hot key, so one shuffle can both deduplicate and group the links.
            edges = deduplicate(
                repartition_for_fanout(
                    links, *owner_keys, row_count=table_stats.row_count
                )
            )
        blocks = (
            edges.groupBy(*edges.drop("friend_id").columns)
            .agg(sort_array(collect_list("friend_id")).alias("friends"))
            .drop("_slice", "_block")
        )
        return cls(blocks, tuple(scope), hot_users, hot_friends).materialized()

    @property
    def owner(self) -> list[str]:
        """The key columns that identify a list's owner."""
        return [*self.scope, "user_id"]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "FriendLists":
        """Apply a function that filters the blocks or modifies their extra columns."""
        return replace(self, blocks=func(self.blocks))

    def join(self, users: DataFrame, how: str = "inner") -> "FriendLists":
        """Join the blocks to a DataFrame with one row per user."""
        return self.transform(
            lambda blocks: skew_join(blocks, users, self.owner, how, left_hot=self.long)
        )

    def materialized(self) -> "FriendLists":
        """Materialize the blocks and refresh their metrics, for lists that are read repeatedly."""
        follower_count = self.popular.size_if_heaviest(self.owner)
        blocks, metrics = materialize_with_metrics(
            self.blocks,
            "friend-lists",
            link_count=zeroifnull(F.sum(size("friends"))),
            peak_load=zeroifnull(F.max(size("friends") * follower_count)),
        )
        return replace(self, blocks=blocks, **metrics)

    def edges(self) -> DataFrame:
        """Return one row per distinct link."""
        return links_of(self.blocks)

    def pairs(self) -> DataFrame:
        """Explode ``friends`` as ``candidate_id`` so links can be joined to candidate pairs."""
        return self.blocks.select(*self.owner, explode("friends").alias("candidate_id"))

    def friend_counts(self) -> DataFrame:
        """Return ``friend_count`` (out-degree) for each user with at least one friend."""
        return self.blocks.groupBy(*self.owner).agg(
            F.sum(size("friends")).alias("friend_count")
        )

    def follower_counts(self) -> DataFrame:
        """Return ``follower_count`` (in-degree) for each user with at least one follower."""
        by_friend = self.edges().groupBy(*self.scope, col("friend_id").alias("user_id"))
        return by_friend.agg(count("*").alias("follower_count"))

    def degrees(self) -> DataFrame:
        """Return ``friend_count`` and ``follower_count`` for every id that appears in a link."""
        counts = self.friend_counts().join(self.follower_counts(), self.owner, "full")
        return counts.fillna(0, ["friend_count", "follower_count"])

    def with_friend_counts(self) -> "FriendLists":
        """Add ``friend_count``, the length of the owner's full list, to each block."""
        if self.long or set(self.blocks.columns) != {*self.owner, "friends"}:
            return self.join(self.friend_counts()).materialized()
        friend_count = size("friends").cast("bigint")
        return self.transform(
            lambda blocks: blocks.withColumn("friend_count", friend_count)
        )

    def attach(
        self, df: DataFrame, on: str = "user_id", hot: HotKeys = NO_HOT_KEYS
    ) -> DataFrame:
        """Join ``df`` to the blocks on the user id column ``on``, whose hot keys are ``hot``."""
        blocks = self.blocks.withColumnRenamed("user_id", on)
        return skew_join(
            df, blocks, [*self.scope, on], left_hot=hot, right_hot=self.long
        )

    def send(
        self, df: DataFrame, on: str = "user_id", hot: HotKeys = NO_HOT_KEYS
    ) -> DataFrame:
        """Fan out each row to one row per ``friend_id`` of the user in column ``on``."""
        return links_of(self.attach(df, on, hot))

    def fetch(self, user_values: DataFrame, how: str = "inner") -> DataFrame:
        """Join links on ``friend_id`` to ``user_values``, which has one row per ``user_id``."""
        join_keys = [*self.scope, "friend_id"]
        friend_values = user_values.withColumnRenamed("user_id", "friend_id")
        return skew_join(
            self.edges(), friend_values, join_keys, how, left_hot=self.popular
        )


def friend_lists(links: DataFrame, scope: Sequence[str] = ()) -> FriendLists:
    """Build directed adjacency lists from a raw link table."""
    return FriendLists.pack(filter_valid_links(links, scope), scope)


def build_reciprocal_lists(links: DataFrame) -> FriendLists:
    """Build adjacency lists from reciprocal links only, where both users list each other."""
    return FriendLists.pack(
        to_bidirectional_links(materialize(two_way_ties(links), "two-way-ties"))
    )
