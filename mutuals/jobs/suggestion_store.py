"""The stored suggestion table, refreshed incrementally for the users a change can affect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from mutuals.jobs.link_store import LinkStore
from mutuals.operators.links import PAIR_KEYS, filter_valid_links
from mutuals.operators.lists import FriendLists, friend_lists
from mutuals.operators.recommend import recommend, recommend_for
from mutuals.operators.skew import lookup_join, rows_per_slice
from mutuals.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_block,
    zstd_compression,
)
from mutuals.sources.stored import StoredTable

_SUGGESTION_SCHEMA = (
    "user_id BIGINT, candidate_id BIGINT, mutual_count BIGINT, rank INT"
)
_CHANGE_SCHEMA = (
    "user_id BIGINT, candidate_id BIGINT, outcome STRING, old_rank INT, old_mutual_count BIGINT, "
    "new_rank INT, new_mutual_count BIGINT"
)

# Full refresh threshold. At one changed list per this many bytes of stored links (about 70 links),
# the affected users and their friends cover most of the graph.
_BYTES_PER_CHANGED_LIST = 512


class SuggestionStore:
    """Store for each user's top ``n`` suggestions under ``path``, and the last refresh's changes."""

    def __init__(self, spark: SparkSession, path: str, n: int):
        self._spark, self.n = spark, n
        self.suggestions = StoredTable(
            spark,
            f"{path}/suggestions",
            _SUGGESTION_SCHEMA,
            key=PAIR_KEYS,
            bucket_by="user_id",
        )
        self.last_changes = StoredTable(
            spark, f"{path}/suggestion_changes", _CHANGE_SCHEMA
        )

    def initialize(self, links: DataFrame) -> "SuggestionStore":
        """Compute and write suggestions for all users, unless already initialized."""
        if not self.suggestions.exists():
            with scratch_block(self._spark), zstd_compression(self._spark):
                self.suggestions.replace(recommend(links, self.n, by_parts=True))
        return self

    def refresh(
        self, links: DataFrame | LinkStore, changed_users: DataFrame, load_id: str
    ) -> None:
        """Incrementally update the table to match a full recompute over the current ``links``.

        ``changed_users`` must include the ``user_id`` of every user whose friend list changed. A
        list affects only its owner and the owner's followers, so only they are recomputed, and only
        their lists and their friends' lists are packed. With a ``LinkStore``, only the buckets of
        those lists are read. Falls back to a full recompute if so many lists changed that finding
        the affected users would cost more than it saves.
        """
        if self.suggestions.has(load_id):
            return
        with scratch_block(self._spark), zstd_compression(self._spark):
            affected, lists = _find_affected_users(links, changed_users)
            recomputed = recommend_for(affected, lists, self.n, by_parts=True)
            self.last_changes.replace(
                _diff_suggestions(self._stored_for(affected), recomputed, self.n)
            )
            changes = self.last_changes.read()
            self.suggestions.upsert(
                changes.where("outcome <> 'left'").selectExpr(
                    *PAIR_KEYS, "new_mutual_count AS mutual_count", "new_rank AS rank"
                ),
                load_id,
                clear=changes.where("outcome = 'left'"),
            )

    def _stored_for(self, users: DataFrame | None) -> DataFrame:
        if users is None:
            return self.suggestions.versions()
        existing = self.suggestions.read_for(users).join(users, "user_id", "left_semi")
        return existing.withColumn("_write", lit(0))


def _find_affected_users(
    links: DataFrame | LinkStore, changed_users: DataFrame
) -> tuple[DataFrame | None, FriendLists]:
    """Return the users to recompute (None for all), and lists covering them and their friends."""
    changed_ids, count = _materialize_distinct_ids(changed_users.select("user_id"))
    if (
        isinstance(links, LinkStore)
        and count * _BYTES_PER_CHANGED_LIST > links.states.byte_count()
    ):
        return None, links.lists()
    followers = _filter_links_by_endpoint(links, "friend_id", changed_ids)
    affected, _ = _materialize_distinct_ids(
        changed_ids.union(followers.select("user_id"))
    )
    friends = _filter_links_by_endpoint(links, "user_id", affected).select("friend_id")
    subgraph = _filter_links_by_endpoint(
        links, "user_id", _materialize_distinct_ids(affected.union(friends))[0]
    )
    return affected, friend_lists(materialize(subgraph, "nearby-links"))


def _filter_links_by_endpoint(
    links: DataFrame | LinkStore, endpoint: str, users: DataFrame
) -> DataFrame:
    """Return the links whose ``endpoint`` column matches one of the users."""
    if isinstance(links, LinkStore):
        links = (
            links.links_from(users) if endpoint == "user_id" else links.links_to(users)
        )
    return lookup_join(
        filter_valid_links(links), users.toDF(endpoint), [endpoint], "left_semi"
    )


def _materialize_distinct_ids(ids: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count distinct ids, so a small set can be joined without shuffling the links."""
    return materialize_with_count(
        ids.selectExpr("bigint(user_id) AS user_id").distinct(), "people"
    )


def _diff_suggestions(old_df: DataFrame, new_df: DataFrame, n: int | None) -> DataFrame:
    """Compare the latest ``_write`` of each old pair with the new pairs, in a single shuffle."""
    combined = old_df.unionByName(new_df, allowMissingColumns=True)
    if n is not None and n <= rows_per_slice(combined.sparkSession):
        # Partition by user so that the shuffled rows compress well.
        combined = combined.repartition("user_id")
    agg_templates = {
        "old": "max_by({}, _write)",
        "new": "max({}) FILTER (WHERE _write IS NULL)",
    }
    agg_exprs = (
        expr(template.format(col_name)).alias(f"{side}_{col_name}")
        for side, template in agg_templates.items()
        for col_name in ("rank", "mutual_count")
    )
    outcome = "IF(old_rank IS NULL, 'entered', IF(new_rank IS NULL, 'left', 'changed'))"
    return (
        combined.groupBy(*PAIR_KEYS)
        .agg(*agg_exprs)
        .where("NOT (old_rank <=> new_rank AND old_mutual_count <=> new_mutual_count)")
        .selectExpr("*", f"{outcome} AS outcome")
    )
