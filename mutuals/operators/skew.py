"""Hot key detection and salted joins for skewed data.

A hot key has too many rows for one task, so it is split into slices (salt buckets). Which keys
count as hot affects only how work is distributed, never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    when,
    xxhash64,
)

from mutuals.sources.scratch import materialize

ROWS_PER_SLICE_SETTING = "spark.mutuals.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 10_000

# Row counts of the largest hot keys are inlined in the query plan. The rest are joined in.
MAX_INLINE_HOT_KEYS = 1_000

# Sampling this many rows of a key estimates its row count to within about 10%.
_MIN_SAMPLE_ROWS_PER_KEY = 100

_SLICES_PER_TASK = 10


def rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have before it is salted."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for a task that fans out its input or holds it in memory."""
    return _SLICES_PER_TASK * rows_per_slice(spark)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that fits the rows and uses all cores, capped at shuffle partitions."""
    required_tasks = row_count // rows_per_task(spark)
    return min(
        max(required_tasks, spark.sparkContext.defaultParallelism),
        shuffle_partitions(spark),
    )


def repartition_for_fanout(
    df: DataFrame, *keys: Column | str, row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows before a fan-out step.

    The partition count is explicit because adaptive query execution (AQE) sees only the small
    input and would coalesce it into too few partitions.
    """
    return df.repartition(task_count(df.sparkSession, row_count), *keys)


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression hashing the key columns. With no columns, all rows share one hash."""
    return f"xxhash64({', '.join(keys) or 0})"


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of the hot keys, by key hash. Falsy if there are none.

    Attributes:
        sizes: Row counts of the largest hot keys, which are inlined in the query plan.
        others: A materialized table of ``key_hash`` and ``size`` for any remaining hot keys.
    """

    sizes: Mapping[int, int] = field(default_factory=dict)
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE
    max_slices: int = 1
    others: DataFrame | None = None

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def row_count(self) -> int:
        """The estimated total row count of the inlined hot keys."""
        return sum(self.sizes.values())

    def size_if_heaviest(self, keys: Sequence[str]) -> Column:
        """Return the estimated row count of a row's key if it is an inlined hot key, else 0."""
        if not self:
            return lit(0)
        hash_expr = key_hash(keys)
        hot_hashes = ", ".join(f"{hot_hash}L" for hot_hash in self.sizes)
        entries = ", ".join(
            f"{hot_hash}L, {size}L" for hot_hash, size in self.sizes.items()
        )
        return expr(
            f"IF({hash_expr} IN ({hot_hashes}), map({entries})[{hash_expr}], 0)"
        )

    def with_size(
        self, df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the estimated row count of each row's key if it is hot, else 0."""
        size = self.size_if_heaviest(keys)
        if self.others is None:
            return df.withColumn(output_col, size)
        # Salt this join too. Inlined hot keys need no match, so their rows can go to any partition.
        num_salts = min(
            min(self.sizes.values()) // self.rows_per_slice + 1, MAX_INLINE_HOT_KEYS
        )
        row_hash = xxhash64(*df.columns)
        salt = when(size > 0, row_hash).otherwise(pmod(row_hash, num_salts))
        size_lookup = self.others.selectExpr(
            "key_hash AS _hash",
            "size AS _size",
            f"explode(sequence(0L, {num_salts - 1})) AS _salt",
        )
        condition = (expr(key_hash(keys)) == col("_hash")) & (salt == col("_salt"))
        joined = df.join(size_lookup, condition, "left").withColumn(
            output_col, coalesce("_size", size)
        )
        return joined.drop(*size_lookup.columns)

    def with_one_slice(
        self,
        df: DataFrame,
        keys: Sequence[str],
        hash_cols: Sequence[str],
        salt_col: str = "_slice",
    ) -> DataFrame:
        """Add a deterministic salt from ``hash_cols``, so task retries assign the same value."""
        salt = pmod(xxhash64(*hash_cols), self._slice_count(salt_col))
        return self.with_size(df, keys, salt_col).withColumn(salt_col, salt)

    def with_every_slice(
        self, df: DataFrame, keys: Sequence[str], salt_col: str
    ) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = explode(sequence(lit(0), self._slice_count(salt_col) - 1))
        return self.with_size(df, keys, salt_col).withColumn(salt_col, salts)

    def _slice_count(self, size_col: str) -> Column:
        return expr(
            f"least({size_col} div {self.rows_per_slice} + 1, {self.max_slices})"
        )


NO_HOT_KEYS = HotKeys()


def find_hot_keys(
    df: DataFrame,
    *key_sets: Sequence[str],
    weight: Column | None = None,
    row_count: int | None = None,
) -> list[HotKeys]:
    """Find the hot keys for each set of key columns in a single pass.

    Each row counts as ``weight`` rows. Unweighted counts are estimated from a sample, as Spark does
    for range partition boundaries, so this pass costs little more than a scan; the jobs that use
    the estimate still process every row. An empty key set treats the whole table as one key.
    ``row_count`` is an upper bound on the rows per key; the pass is skipped if it fits one slice.
    """
    spark = df.sparkSession
    threshold = rows_per_slice(spark)
    if row_count is not None and row_count <= threshold:
        return [NO_HOT_KEYS for _ in key_sets]
    if weight is None:
        fraction = min(1.0, _MIN_SAMPLE_ROWS_PER_KEY / threshold)
        df = df.sample(fraction, seed=0)
        weight = lit(1 / fraction)
    hashes = array(*(expr(key_hash(keys)) for keys in key_sets))
    rank_window = Window.partitionBy("key_set").orderBy(desc("size"))
    hot_key_sizes = (
        df.select(
            weight.alias("weight"), posexplode(hashes).alias("key_set", "key_hash")
        )
        .groupBy("key_set", "key_hash")
        .agg(F.sum("weight").cast("bigint").alias("size"))
        .where(f"size > {threshold}")
    )
    ranked = hot_key_sizes.withColumn("place", row_number().over(rank_window))
    top_keys = ranked.where(f"place <= {MAX_INLINE_HOT_KEYS}").collect()

    def build_hot_keys(index: int) -> HotKeys:
        sizes = {row.key_hash: row.size for row in top_keys if row.key_set == index}
        others = None
        if len(sizes) == MAX_INLINE_HOT_KEYS:
            overflow = hot_key_sizes.where(
                (col("key_set") == index) & ~col("key_hash").isin(*sizes)
            )
            others = materialize(overflow.drop("key_set"), "hot-keys")
        return HotKeys(sizes, threshold, shuffle_partitions(spark), others)

    return list(map(build_hot_keys, range(len(key_sets))))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_hot: HotKeys = NO_HOT_KEYS,
    right_hot: HotKeys = NO_HOT_KEYS,
    hot_on: Sequence[str] | None = None,
) -> DataFrame:
    """Run an equi-join, salting each side's hot keys and replicating the other side's matches.

    A key that is hot on both sides is joined on every combination of left and right salts. Only an
    inner join can salt its right side; left, semi and anti joins can salt their left. ``hot_on``
    names the columns used to detect the hot keys, if they are a subset of the join keys ``on``.
    """
    if right_hot and how != "inner":
        raise ValueError(f"A {how} join cannot slice its right side")
    if (left_hot or right_hot) and left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            f"The key columns {list(on)} must have the same types on both sides"
        )
    keys, salt_cols = hot_on or on, []
    if left_hot:
        left = left_hot.with_one_slice(left, keys, left.columns, "_left_slice")
        right = left_hot.with_every_slice(right, keys, "_left_slice")
        salt_cols.append("_left_slice")
    if right_hot:
        right = right_hot.with_one_slice(right, keys, right.columns, "_right_slice")
        left = right_hot.with_every_slice(left, keys, "_right_slice")
        salt_cols.append("_right_slice")
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Join to a table with one row per key, salting the keys that are hot in ``facts``."""
    (hot_keys,) = find_hot_keys(facts, on, row_count=row_count)
    return skew_join(facts, dimension, on, how, left_hot=hot_keys)
