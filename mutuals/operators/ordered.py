"""Window functions (rank, running sum, lag, lead) for groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from mutuals.operators.skew import find_hot_keys
from mutuals.sources.scratch import materialize, materialize_with_metrics

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Rows to keep per group: an integer, a column that is constant within a group, or None for all.
Limit = int | Column | None


@dataclass(frozen=True)
class Ordered:
    """A DataFrame with grouping keys and a sort order within each group.

    Normal-sized groups use standard windows. Oversized groups are range-partitioned into
    consecutive slices: the window runs within each slice, and one aggregate per slice propagates
    values across slice boundaries.

    Attributes:
        slice_count: Number of slices, or 0 when using standard windows.
        gathered: Whether each slice is already in its own partition.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    slice_count: int = 0
    gathered: bool = False

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "Ordered":
        """Order the groups, using slices if a scan of ``df`` finds a hot key."""
        (hot_keys,) = find_hot_keys(df, keys)
        return cls.in_slices(df, keys, order) if hot_keys else cls(df, keys, order)

    @classmethod
    def in_slices(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "Ordered":
        """Range-partition and sort groups known to be large. With no keys, ``df`` is one group."""
        sliced_df = (
            df.repartitionByRange(*keys, *order)
            .sortWithinPartitions(*keys, *order)
            .withColumn("_slice", spark_partition_id())
            .withColumn("_place", monotonically_increasing_id())
        )
        materialized_df, metrics = materialize_with_metrics(
            sliced_df, "slices", last=F.max("_slice")
        )
        return cls(
            materialized_df, keys, ["_place"], slice_count=(metrics["last"] or 0) + 1
        )

    def where(self, condition: Column) -> "Ordered":
        """Filter the rows, preserving their order."""
        return replace(self, rows=self.rows.where(condition))

    def running_sum(self, **amounts: Column) -> "Ordered":
        """Add a per-group running sum of each non-null amount, including the current row."""

        def cumulative_sum(
            name: str, window: WindowSpec, frame_end: int = Window.currentRow
        ) -> Column:
            return F.sum(name).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        return self._scan(
            amounts,
            within=cumulative_sum,
            summary=F.sum,
            across=lambda name, window: cumulative_sum(name, window, frame_end=-1),
            combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
        )

    def previous(self, **values: Column) -> "Ordered":
        """Add the previous non-null value of each expression (``lag`` ignoring nulls)."""
        return self._nearest(values, "lag", max_by)

    def following(self, **values: Column) -> "Ordered":
        """Add the next non-null value of each expression (``lead`` ignoring nulls)."""
        return self._nearest(values, "lead", min_by)

    def stored(self, **metrics: Column) -> tuple["Ordered", dict[str, Any]]:
        """Materialize the rows and return them with the values of the given global aggregates."""
        df, metric_values = materialize_with_metrics(self.rows, "ordered", **metrics)
        return replace(self, rows=df, gathered=False), metric_values

    def result(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal ones."""
        return self.rows.drop("_slice", "_place")

    def _nearest(
        self, values: dict[str, Column], offset_func: str, boundary_agg: Callable
    ) -> "Ordered":
        def get_nearest_value(name: str, window: WindowSpec) -> Column:
            return expr(f"{offset_func}({name}) IGNORE NULLS").over(window)

        def get_boundary_value(name: str) -> Column:
            return boundary_agg(name, when(col(name).isNotNull(), col("_place")))

        return self._scan(
            values, get_nearest_value, get_boundary_value, get_nearest_value, coalesce
        )

    def _scan(
        self,
        inputs: dict[str, Column],
        within: Callable[[str, WindowSpec], Column],
        summary: Callable[[str], Column],
        across: Callable[[str, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Ordered":
        df = self.rows.withColumns(inputs)
        partition_keys = [*self.keys, "_slice"] if self.slice_count else list(self.keys)
        local_window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        window_cols = {name: within(name, local_window) for name in inputs}
        if not self.slice_count:
            return replace(self, rows=df.withColumns(window_cols))

        # The window's own shuffle would hash several slices to one task and leave others idle.
        partitioned_df = (
            df if self.gathered else df.repartitionById(self.slice_count, "_slice")
        )
        windowed_df = partitioned_df.withColumns(window_cols)
        group_window = Window.partitionBy(*self.keys)
        cross_slice_window = group_window.orderBy("_slice")
        carryover = struct(
            *(across(name, cross_slice_window).alias(name) for name in inputs)
        )
        carryover_df = (
            df.groupBy(*partition_keys)
            .agg(*(summary(name).alias(name) for name in inputs))
            .select(
                *partition_keys,
                carryover.alias("_carried"),
                count("*").over(group_window).alias("_slices"),
            )
            .where("_slices > 1")
            .select(struct(*partition_keys).alias("_part"), "_carried")
        )
        # Only a slice's first and last groups can span slices, so at most two rows per slice
        # are broadcast.
        join_condition = [
            col(name).eqNullSafe(col(f"_part.{name}")) for name in partition_keys
        ]
        combined_df = windowed_df.join(
            broadcast(carryover_df), join_condition, "left"
        ).withColumns(
            {name: combine(col(name), col(f"_carried.{name}")) for name in inputs}
        )
        return replace(self, rows=combined_df.drop("_part", "_carried"), gathered=True)


def rank_with_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: Limit = None
) -> DataFrame:
    """Add ``rank`` with a standard window and keep the top ``n``. For groups of bounded size."""
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df if n is None else ranked_df.where(col("rank") <= n)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: Limit
) -> DataFrame:
    """Add ``rank`` and keep the top ``n`` rows per group (all if None), for groups of any size.

    For a small ``n``, Spark's window group limit trims each group to ``n`` rows per task before
    the shuffle. Otherwise the groups are ranked in range-partitioned slices.
    """
    if isinstance(n, int) and n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return rank_with_window(df, keys, order, n)
    ranked_df = Ordered.in_slices(df, keys, order).running_sum(rank=lit(1)).result()
    top_df = ranked_df if n is None else ranked_df.where(col("rank") <= n)
    return top_df.withColumn("rank", col("rank").cast("int"))
