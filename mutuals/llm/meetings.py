"""Plan which rows of a blocked incidence matrix to compare in each block pair.

An entry is one prefix ``shingle`` of a ``row``, with the row's ``block``, its size ``n_shingles``
and the ``largest`` set size it can match if this is their first common column. A comparison routes
a ``row`` from its ``block`` to the product of ``low_block`` and ``high_block``. Plans may contain
duplicate comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, min_by, struct

from mutuals.operators.skew import find_hot_keys, lookup_join, skew_join
from mutuals.sources.scratch import materialize, materialize_with_count


def plan_all_comparisons(entries: DataFrame) -> DataFrame:
    """Plan comparisons that find every link whose first common column is in ``entries``."""
    return _route_probes_to_blocks(entries, entries)


def plan_anchor_comparisons(entries: DataFrame) -> DataFrame:
    """Plan comparisons of each column's rows with its anchor, roughly its most frequent block."""
    return _plan_comparisons_for(
        _with_approx_mode(entries, "block").where("block = commonest"), entries
    )


def plan_cross_label_comparisons(entries: DataFrame) -> DataFrame:
    """Like ``plan_all_comparisons``, but skip pairs sharing their column's dominant ``label``."""
    return _plan_comparisons_for(
        _with_approx_mode(entries, "label").where("label <> commonest"), entries
    )


def split_hot_columns(
    entries: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split entries into regular columns (up to ``max_rows`` rows) and hot columns (or None)."""
    hot_columns = entries.groupBy("shingle").count().where(col("count") > max_rows)
    hot_columns, hot_count = materialize_with_count(hot_columns, "crowds")
    if not hot_count:
        return entries, None
    with_counts = materialize(
        lookup_join(entries, hot_columns, ["shingle"], "left"), "entries"
    )
    is_hot = col("count").isNotNull()
    return with_counts.where(~is_hot).drop("count"), with_counts.where(is_hot).drop(
        "count"
    )


def _with_approx_mode(entries: DataFrame, value_col: str) -> DataFrame:
    """Add ``commonest``, the approximate mode of ``value_col`` for each shingle.

    Its frequency is within a factor of two of the maximum. Near ties go to the lowest value, so
    that shingles from the same cluster usually get the same mode.
    """
    sort_key = struct(-floor(log2("count")), value_col)
    value_counts = entries.groupBy("shingle", value_col).count()
    modes = value_counts.groupBy("shingle").agg(
        min_by(value_col, sort_key).alias("commonest")
    )
    return lookup_join(entries, modes, ["shingle"])


def _plan_comparisons_for(selected: DataFrame, entries: DataFrame) -> DataFrame:
    """Plan comparisons that find the links with at least one endpoint in ``selected``."""
    selected = materialize(selected, "chosen-entries")
    return _route_probes_to_blocks(selected, entries).union(
        _route_probes_to_blocks(entries, selected)
    )


def _route_probes_to_blocks(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Route each probe to blocks where another, size-compatible target row has its shingle."""
    column_stats = targets.groupBy("shingle", col("block").alias("other")).agg(
        F.min("row").alias("first_host"),
        F.max("row").alias("last_host"),
        F.min("n_shingles").alias("other_size"),
        F.max("largest").alias("other_largest"),
    )
    column_stats, stats_count = materialize_with_count(column_stats, "columns")
    (hot_probe_keys,) = find_hot_keys(probes, ["shingle"])
    (hot_target_keys,) = find_hot_keys(column_stats, ["shingle"], row_count=stats_count)
    return (
        skew_join(
            probes,
            column_stats,
            ["shingle"],
            left_hot=hot_probe_keys,
            right_hot=hot_target_keys,
        )
        .where("other_size <= largest AND n_shingles <= other_largest")
        .where("row <> first_host OR row <> last_host")
        .selectExpr(
            "row",
            "block",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )
