"""Measure and cap how often each candidate is suggested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from mutuals.operators.links import PAIR_KEYS
from mutuals.operators.ordered import Ordered, rank_with_window, top_n_per_group
from mutuals.operators.skew import find_hot_keys, skew_join
from mutuals.sources.scratch import LoopState, materialize_with_metrics


def exposure_curve(suggestions: DataFrame) -> DataFrame:
    """Rank candidates by suggestion count and add their cumulative share of all suggestions."""
    counts = suggestions.groupBy("candidate_id").agg(
        count("*").alias("times_suggested"), expr("count_if(rank = 1) AS times_first")
    )
    counts, metrics = materialize_with_metrics(
        counts, "exposure", total=F.sum("times_suggested")
    )
    return (
        Ordered.in_slices(counts, [], [desc("times_suggested"), "candidate_id"])
        .running_sum(exposure_rank=lit(1), so_far=col("times_suggested"))
        .result()
        .withColumn("cumulative_share", col("so_far") / (metrics["total"] or 1))
        .drop("so_far")
    )


def cap_exposure(shortlists: DataFrame, per_user: int, per_candidate: int) -> DataFrame:
    """Greedily select pairs by descending ``mutual_count``, within per-user and per-candidate caps.

    A direct greedy scan would be sequential. Deferred acceptance (Gale and Shapley, 1962) produces
    the same matching in parallel, because both sides rank pairs in the same order. In each
    iteration, users propose their top remaining pairs, and candidates at capacity reject all pairs
    ranked below their last accepted one. The loop converges when no more pairs are rejected.
    """
    user_preference = [desc("mutual_count"), "candidate_id"]
    candidate_preference = [desc("mutual_count"), "user_id"]
    sort_key = expr("struct(-mutual_count AS weakness, user_id)")
    state = LoopState("shortlists")
    pairs = shortlists.select(*PAIR_KEYS, "mutual_count").where(lit(per_candidate > 0))
    remaining, previous_metrics = state.save(pairs, pairs=count("*"))
    (hot_candidates,) = find_hot_keys(remaining, ["candidate_id"])
    while True:
        proposals = rank_with_window(
            remaining, ["user_id"], user_preference, per_user
        ).drop("rank")
        cutoffs = (
            top_n_per_group(
                proposals, ["candidate_id"], candidate_preference, per_candidate
            )
            .where(col("rank") == per_candidate)
            .select("candidate_id", sort_key.alias("last_held"))
        )
        eligible = skew_join(
            remaining, cutoffs, ["candidate_id"], "left", left_hot=hot_candidates
        )
        eligible = eligible.where(
            col("last_held").isNull() | (sort_key <= col("last_held"))
        )
        remaining, metrics = state.save(
            eligible.select(*PAIR_KEYS, "mutual_count"), pairs=count("*")
        )
        if metrics == previous_metrics:
            return rank_with_window(remaining, ["user_id"], user_preference, per_user)
        previous_metrics = metrics
