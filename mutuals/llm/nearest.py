"""An exact top-k inner-product join over Voronoi cells (Lu, Shen, Chen and Ooi, 2012).

Queries and data vectors are assigned to their nearest pivot. A summary of each cell (its radius and
a few witness vectors) gives every query a lower bound on its k-th score. A vector at distance ``d``
from pivot ``p`` scores at most ``q . p + |q| * d``, so the bound implies a minimum distance from the
pivot for the candidates in each cell. Queries in neighbouring cells are grouped, each group receives
only the vectors at or beyond those distances, and tasks score bounded partitions of a group by
matrix multiplication.

The choice of pivots affects only pruning. Vectors are integers, so scores and ties are exact.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    expr,
    floor,
    forall,
    isnull,
    monotonically_increasing_id,
    size,
    transform,
    when,
    xxhash64,
)

from mutuals.llm.batches import (
    add_columns,
    get_lengths,
    lengths_to_offsets,
    batch_slices,
)
from mutuals.llm.tables import materialize_with_row_ids
from mutuals.operators.ordered import top_n_per_group
from mutuals.operators.skew import find_hot_keys, skew_join
from mutuals.sources.scratch import materialize
from mutuals.sources.stored import empty_dataframe

_RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT"
_SAMPLE_PER_PIVOT = 16
_LLOYD_STEPS = 5
_MAX_WITNESSES = 16
_SCORES_PER_STEP = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min

# Bounds are computed in floating point, so relax them by a margin well above the rounding error.
_MARGIN = 1e-9


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` of each component, or null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class SearchLimits:
    """Limits on broadcast size and per-task input size. They never affect the result.

    Pivots are fitted to a sample of at most sixteen vectors per pivot.
    """

    max_pivots: int = 1_024
    queries_per_group: int = 2_048
    vectors_per_task: int = 8_192


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    layout: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties go to the smaller ``vec_id``, and
    a query with fewer than ``k`` candidates gets them all. Rows with a null id, vector or component
    are dropped, and shorter vectors are zero-padded. Duplicate rows count as separate queries and
    separate candidates. Extra columns are ignored, and the result is empty if either input is. The
    job fails if the norms of two vectors are so large that their score might overflow 64 bits.
    """
    spark = data.sparkSession
    queries, data = _filter_valid_vectors(queries), _filter_valid_vectors(data)
    (query_count, query_dim), (data_count, data_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first() for df in (queries, data)
    )
    if k < 1 or not query_count or not data_count:
        return empty_dataframe(spark, _RESULT_SCHEMA)

    pivot_count = min(layout.max_pivots, math.isqrt(data_count))
    pivots = _fit_pivots(data, pivot_count, max(query_dim, data_dim, 1))
    data = materialize(_assign_cells(data, pivots), "cells")
    summary = spark.sparkContext.broadcast(_summarize_cells(data, pivots, k))
    queries = materialize_with_row_ids(
        _with_score_lower_bound(
            _assign_cells(queries, pivots), summary, k, skip_own_id
        ),
        "queries",
    )
    queries = _assign_query_groups(queries, layout.queries_per_group)

    required_cells = materialize(_needs(queries, summary), "needs")
    partition_count = ceil(F.sum("vectors") / layout.vectors_per_task).alias("parts")
    group_partitions = materialize(
        required_cells.groupBy("group").agg(partition_count), "parts"
    )
    (hot_cells,) = find_hot_keys(data, ["cell"], row_count=data_count)
    replicated_data = (
        skew_join(
            data,
            required_cells.join(group_partitions, "group"),
            ["cell"],
            left_hot=hot_cells,
        )
        .where("distance >= least_distance")
        .selectExpr("group", "pmod(lot, parts) AS part", "vec_id", "vector")
    )
    replicated_queries = queries.join(group_partitions, "group").selectExpr(
        "group",
        "explode(sequence(0L, parts - 1)) AS part",
        "row",
        "vec_id",
        "vector",
        "floor",
    )

    def search_partition(local_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _local_top_k(local_queries, candidates, pivots.shape[1], k, skip_own_id)

    cogrouped = replicated_queries.groupBy("group", "part").cogroup(
        replicated_data.groupBy("group", "part")
    )
    local_results = cogrouped.applyInArrow(
        search_partition, "row BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    top_k = top_n_per_group(local_results, ["row"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr("CAST(vec_id AS BIGINT)", "CAST(vector AS ARRAY<BIGINT>)")
    return typed.where(col("vec_id").isNotNull() & ~exists("vector", isnull))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < get_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floating point when it cannot lose precision."""
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (queries, vectors)
    )
    if score_bound < 2**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    if score_bound * (1 + _MARGIN) >= 2**63:
        raise OverflowError("The inner products of these vectors may not fit 64 bits")
    return queries @ vectors.T


def _nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (vectors @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_pivots(data: DataFrame, pivot_count: int, dim: int) -> np.ndarray:
    """Fit k-means centroids to a bounded sample and return them in greedy nearest-neighbour order."""
    sample_df = data.orderBy(xxhash64("vec_id", "vector")).limit(
        pivot_count * _SAMPLE_PER_PIVOT
    )
    sample = _to_matrix(sample_df.toArrow()["vector"], dim).astype(float)
    pivots = sample[:pivot_count]
    for _ in range(_LLOYD_STEPS):
        cells = _nearest_pivot(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    for i in range(1, len(pivots)):
        nearest = i + _nearest_pivot(pivots[i - 1 : i], pivots[i:])[0]
        pivots[[i, nearest]] = pivots[[nearest, i]]
    return pivots


def _assign_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``cell``, the ``distance`` to its pivot, and ``lot``, a salt that spreads even duplicates."""

    def assign(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        matrix = _to_matrix(vectors, pivots.shape[1])
        cells = _nearest_pivot(matrix, pivots)
        return cells, np.linalg.norm(matrix - pivots[cells], axis=1)

    batch_size = _SCORES_PER_STEP // len(pivots) * pivots.shape[1]
    assigned = add_columns(
        rows, ["vector"], assign, "cell BIGINT, distance DOUBLE", step=batch_size
    )
    return assigned.withColumn("lot", xxhash64(monotonically_increasing_id()))


def _summarize_cells(
    data: DataFrame, pivots: np.ndarray, k: int
) -> dict[str, np.ndarray]:
    """Collect each non-empty cell's pivot, size, radius and witnesses (vectors nearest the pivot)."""
    cell_stats = data.groupBy("cell").agg(count("*"), F.max("distance")).toArrow()
    cell_ids, sizes, radii = (column.to_numpy() for column in cell_stats.columns)
    witnesses = top_n_per_group(
        data, ["cell"], ["distance", "lot"], min(k + 1, _MAX_WITNESSES)
    )
    witnesses = witnesses.select("vec_id", "vector").toArrow()
    return {
        "cells": cell_ids,
        "pivots": pivots[cell_ids],
        "sizes": sizes,
        "radii": radii,
        "witness_ids": witnesses["vec_id"].to_numpy(),
        "witnesses": _to_matrix(witnesses["vector"], pivots.shape[1]),
    }


def _with_score_lower_bound(
    queries: DataFrame, summary: Broadcast, k: int, skip_own_id: bool
) -> DataFrame:
    """Add ``floor``, the k-th best witness score, a lower bound on the query's top-k scores."""

    def compute_lower_bounds(vectors: pa.Array, ids: pa.Array) -> list[np.ndarray]:
        witnesses = summary.value["witnesses"]
        scores = _scores(_to_matrix(vectors, witnesses.shape[1]), witnesses)
        if skip_own_id:
            scores[ids.to_numpy()[:, None] == summary.value["witness_ids"]] = _NO_SCORE
        return [_kth_best(scores, k)]

    witness_count, dim = summary.value["witnesses"].shape
    batch_size = _SCORES_PER_STEP // witness_count * dim
    return add_columns(
        queries,
        ["vector", "vec_id"],
        compute_lower_bounds,
        "floor BIGINT",
        step=batch_size,
    )


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    if scores.shape[1] < k:
        return np.full(len(scores), _NO_SCORE)
    return np.partition(scores, -k, axis=1)[:, -k].copy()


def _assign_query_groups(queries: DataFrame, group_size: int) -> DataFrame:
    """Add ``group`` by splitting the queries, in cell order, into groups of about ``group_size``."""
    cell_counts = queries.groupBy("cell").count().toArrow().sort_by("cell")
    cell_counts = cell_counts.append_column(
        "earlier", pa.array(lengths_to_offsets(cell_counts["count"].to_numpy())[:-1])
    )
    with_counts = queries.join(
        broadcast(queries.sparkSession.createDataFrame(cell_counts)), "cell"
    )
    return with_counts.withColumn(
        "group", expr(f"(earlier + pmod(lot, count)) div {group_size}")
    )


def _needs(queries: DataFrame, summary: Broadcast) -> DataFrame:
    """Return the cells each group must search, with their minimum pivot distance and vector count."""

    def prune_cells(group: pa.Table) -> pa.Table:
        cell_stats = summary.value
        pivots = cell_stats["pivots"]
        radii = cell_stats["radii"]
        vectors = _to_matrix(group["vector"], pivots.shape[1]).astype(float)
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1)
        score_gaps = group["floor"].to_numpy()[:, None] - vectors @ pivots.T
        min_distances = (score_gaps / norms[:, None]).min(axis=0)
        min_distances -= _MARGIN * (np.linalg.norm(pivots, axis=1) + radii)
        columns = {
            "cell": cell_stats["cells"],
            "least_distance": min_distances,
            "vectors": cell_stats["sizes"],
        }
        cell_bounds = pa.table(
            {"group": pa.repeat(group["group"][0], len(min_distances)), **columns}
        )
        return cell_bounds.filter(min_distances <= radii)

    schema = "group BIGINT, cell BIGINT, least_distance DOUBLE, vectors BIGINT"
    return (
        queries.select("group", "vector", "floor")
        .groupBy("group")
        .applyInArrow(prune_cells, schema)
    )


def _local_top_k(
    queries: pa.Table, candidates: pa.Table, dim: int, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` among these candidates, excluding scores below its lower bound."""
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["vector"], dim)
    results = []
    for batch_slice in batch_slices(np.full(len(queries), len(ids)), _SCORES_PER_STEP):
        query_batch = queries[batch_slice]
        scores = _scores(_to_matrix(query_batch["vector"], dim), vectors)
        if skip_own_id:
            scores[query_batch["vec_id"].to_numpy()[:, None] == ids] = _NO_SCORE
        threshold = np.maximum(
            _kth_best(scores, k), query_batch["floor"].to_numpy()
        ).clip(_NO_SCORE + 1)[:, None]
        is_above = scores > threshold
        is_tied = scores == threshold
        remaining_slots = k - is_above.sum(axis=1, keepdims=True)
        query_idx, vector_idx = np.nonzero(
            is_above | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots)
        )
        query_columns = query_batch.select(["row", "vec_id"]).take(query_idx).columns
        names = ["row", "query_id", "vec_id", "score"]
        results.append(
            pa.table(
                [*query_columns, ids[vector_idx], scores[query_idx, vector_idx]], names
            )
        )
    return pa.concat_tables(results)
