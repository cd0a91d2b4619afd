"""Select the top candidates for many users from shared, ranked candidate pools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, zeroifnull

from mutuals.operators.lists import BLOCK_SIZE
from mutuals.operators.ordered import top_n_per_group
from mutuals.operators.skew import lookup_join, repartition_for_fanout
from mutuals.sources.scratch import materialize, materialize_with_metrics


def select_pool_candidates(
    requests: DataFrame,
    members: DataFrame,
    pool_keys: Sequence[str],
    score_col: str,
    exclusions: DataFrame,
    n: int | Column,
) -> DataFrame:
    """Return at least the top ``n`` non-excluded pool members for each request.

    A user with d exclusions skips at most d + 1 members, including themselves, so only the top
    n + d + 1 ranks need to be checked. The cost scales with the number of exclusions rather than
    with users times members.

    Args:
        requests: Distinct rows that identify a user and, through ``pool_keys``, a pool.
        members: The ``pool_keys`` columns, ``candidate_id`` and ``score_col`` (higher is better).
        exclusions: Pairs to exclude, as the user key columns and ``candidate_id``.

    Returns:
        A DataFrame with the columns of ``requests`` and ``members``.
    """
    user_keys = exclusions.drop("candidate_id").columns
    request_cols = requests.columns
    request_depths, metrics = materialize_with_metrics(
        requests.join(exclusions.groupBy(*user_keys).count(), user_keys, "left").select(
            *request_cols, (zeroifnull("count") + n + 1).alias("depth")
        ),
        "requests",
        requests=count("*"),
        deepest=zeroifnull(F.max("depth")),
        places=zeroifnull(F.sum("depth")),
    )
    top_members = top_n_per_group(
        members, pool_keys, [desc(score_col), "candidate_id"], metrics["deepest"]
    )
    top_members = materialize(
        top_members.withColumn("rank", col("rank").cast("bigint")), "pool-leaders"
    )

    pool_sizes = top_members.groupBy(*pool_keys).count()
    rank_ranges = (
        lookup_join(
            request_depths.where("depth > 0"),
            pool_sizes,
            pool_keys,
            row_count=metrics["requests"],
        )
        .withColumn("depth", least("depth", "count"))
        .withColumn("start", expr(f"explode(sequence(1L, depth, {BLOCK_SIZE}L))"))
    )
    request_ranks = repartition_for_fanout(
        rank_ranges, *request_cols, "start", row_count=metrics["places"]
    ).selectExpr(
        *request_cols,
        f"explode(sequence(start, least(depth, start + {BLOCK_SIZE - 1}))) AS rank",
    )
    return (
        lookup_join(
            request_ranks,
            top_members,
            [*pool_keys, "rank"],
            row_count=metrics["requests"],
        )
        .where("user_id <> candidate_id")
        .join(exclusions, exclusions.columns, "left_anti")
        .drop("rank")
    )
