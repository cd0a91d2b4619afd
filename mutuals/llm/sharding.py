"""Assign documents to balanced shards, co-locating linked ones with balanced label propagation.

Linked documents start evenly distributed. Each iteration uses joins to count every document's
neighbours per shard and proposes moves that improve locality. Moves are approved in descending
order of gain per byte, subject to shard capacity (Ugander and Backstrom, 2013). Groups larger than
a shard are added only after the others have been co-located, since they fill any shard they move
to. Unlinked documents skip label propagation and are assigned last to balance the shards.

A fully connected group of documents is stored as membership rows, never as pairwise edges. A single
link is a group of two.
"""

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    length,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mutuals.llm.tables import digest, materialize_with_row_ids
from mutuals.operators.ordered import Ordered
from mutuals.operators.skew import HotKeys, find_hot_keys, lookup_join, skew_join
from mutuals.sources.scratch import LoopState, materialize, materialize_with_count

RECORD_OVERHEAD = 8

# Capacity is allocated to hash buckets ("lots") of documents, so the driver only collects a bounded
# table of totals. Bucket counts are per shard for initial assignment and per shard pair for moves.
_LOTS_PER_SHARD, _LOTS_PER_ROUTE = 256, 32


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    slack: float = 0.01,
    max_rounds: int = 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, numbered from 0 in id order.

    Documents are linked by identical text and by any ``links`` (``doc_id``, ``linked_id``).
    A row's ``size`` is its text's UTF-8 byte length plus ``RECORD_OVERHEAD``. No shard exceeds the
    mean size by more than the larger of the fraction ``slack`` and one bucket (about 1/256 of a
    shard, or a single larger document). Groups larger than a shard are split. ``text_crc32`` lets
    readers verify shard contents. Slots are contiguous, and assignments are deterministic
    regardless of input order and partitioning.

    Every row is assigned, including those with null or duplicate ids. A null text has zero bytes
    and matches no other text. Links with a null or unknown endpoint are ignored, duplicate links
    count once, and links to a duplicate id resolve to one of its rows. Extra columns are ignored,
    and empty input produces empty output.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError(
            f"Need at least one shard and no negative slack: {num_shards}, {slack}"
        )
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats = docs.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        digest(col("text")).alias("text_key"),
    )
    rows = _assign_row_numbers(doc_stats)
    capacity = (rows.agg(F.sum("size")).first()[0] or 0) * (1 + slack) / num_shards
    memberships = materialize(_build_memberships(rows, links), "memberships")

    shard_loads = np.zeros(num_shards, np.int64)
    linked = rows.selectExpr("row", "size", "0L AS shard").limit(0)
    for phase in _plan_membership_phases(memberships, rows, capacity):
        new_rows = rows.join(phase, "row", "left_semi").join(linked, "row", "left_anti")
        linked = linked.unionByName(
            _assign_initial_shards(new_rows.select("row", "size"), shard_loads)
        )
        linked = _propagate_shard_labels(
            linked, phase, shard_loads, capacity, max_rounds
        )
    all_rows = materialize(
        rows.drop("text_key").join(linked.drop("size"), "row", "left"), "placed"
    )
    unlinked = _assign_initial_shards(
        all_rows.where("shard IS NULL").drop("shard"), shard_loads
    )

    assignments = all_rows.where("shard IS NOT NULL").unionByName(unlinked)
    slots = Ordered.in_slices(assignments, ["shard"], ["doc_id", "row"]).running_sum(
        slot=lit(1)
    )
    return slots.result().selectExpr(
        "doc_id", "size", "text_crc32", "CAST(shard AS INT)", "slot - 1 AS slot"
    )


def _assign_row_numbers(doc_stats: DataFrame) -> DataFrame:
    """Add ``row``, a row number ordered by id and text digest that is used for all bucketing."""
    ordered = Ordered.in_slices(
        materialize_with_row_ids(doc_stats, "sizes"), [], ["doc_id", "text_key", "row"]
    )
    return materialize(ordered.running_sum(row=lit(1)).result(), "rows")


def _build_memberships(rows: DataFrame, links: DataFrame | None) -> DataFrame:
    """Return the (``row``, ``group``) memberships of groups with at least two members."""
    text_groups = rows.where("text_key IS NOT NULL").selectExpr(
        "row", "xxhash64(text_key) AS group"
    )
    duplicate_groups = (
        text_groups.groupBy("group").count().where("count > 1").drop("count")
    )
    duplicates = lookup_join(text_groups, duplicate_groups, ["group"])
    if links is None:
        return duplicates
    endpoints = sort_array(array("doc_id", "linked_id").cast("array<bigint>"))
    edges = (
        links.where("doc_id <> linked_id").select(endpoints.alias("ends")).distinct()
    )
    edge_members = edges.select(
        xxhash64("ends").alias("group"), explode("ends").alias("id")
    )
    id_to_row = rows.groupBy(col("doc_id").cast("bigint").alias("id")).agg(
        F.min("row").alias("row")
    )
    return duplicates.unionByName(
        lookup_join(edge_members, id_to_row, ["id"]).drop("id")
    )


def _plan_membership_phases(
    memberships: DataFrame, rows: DataFrame, capacity: float
) -> list[DataFrame]:
    """Return memberships per phase: groups that fit a shard, then all groups if any do not fit."""
    group_sizes = (
        lookup_join(memberships, rows.select("row", "size"), ["row"])
        .groupBy("group")
        .sum("size")
    )
    oversized = group_sizes.where(col("sum(size)") > capacity).select("group")
    oversized, oversized_count = materialize_with_count(oversized, "oversized-groups")
    if not oversized_count:
        return [memberships]
    within_capacity = lookup_join(memberships, oversized, ["group"], "left_anti")
    return [materialize(within_capacity, "memberships"), memberships]


def _assign_initial_shards(rows: DataFrame, shard_loads: np.ndarray) -> DataFrame:
    """Add ``shard`` by greedily assigning the largest remaining bucket to the least loaded shard.

    Updates ``shard_loads`` in place.
    """
    rows = rows.withColumn(
        "lot", pmod(xxhash64("row"), _LOTS_PER_SHARD * len(shard_loads))
    )
    buckets = rows.groupBy("lot").agg(F.sum("size").alias("size")).toArrow()
    buckets = buckets.sort_by([("size", "descending"), ("lot", "ascending")])
    load_heap = sorted((load, shard) for shard, load in enumerate(shard_loads.tolist()))
    shard_ids = []
    for size in buckets["size"].to_pylist():
        shard = load_heap[0][1]
        shard_loads[shard] += size
        heapq.heapreplace(load_heap, (int(shard_loads[shard]), shard))
        shard_ids.append(shard)
    bucket_to_shard = pa.table(
        {"lot": buckets["lot"], "shard": pa.array(shard_ids, pa.int64())}
    )
    return rows.join(
        broadcast(rows.sparkSession.createDataFrame(bucket_to_shard)), "lot"
    ).drop("lot")


def _propagate_shard_labels(
    assignments: DataFrame,
    memberships: DataFrame,
    shard_loads: np.ndarray,
    capacity: float,
    max_rounds: int,
) -> DataFrame:
    """Reassign rows until convergence or ``max_rounds``, updating ``shard_loads`` in place.

    A shard that rejected a move stays marked as full until a move out of it is proposed.
    """
    move_keys = ["shard", "target", "lot"]
    hot_keys = find_hot_keys(memberships, ["row"], ["group"])
    state, full_shards = LoopState("wishes"), []
    for iteration in range(max_rounds):
        proposals, metrics = state.save(
            _propose_moves(assignments, memberships, hot_keys, full_shards, iteration),
            restless=count_if(col("target") != col("shard")),
        )
        assignments = proposals.select("row", "size", "shard")
        if not metrics["restless"]:
            break
        requests = (
            proposals.where("lot IS NOT NULL")
            .groupBy(*move_keys)
            .sum("size", "gain")
            .collect()
        )
        approved, rejecting_shards = _approve_moves(requests, shard_loads, capacity)
        full_shards = sorted(
            {*full_shards} - {request.shard for request in requests}
            | {*rejecting_shards}
        )
        moves = pa.table(list(np.array(approved, np.int64).reshape(-1, 3).T), move_keys)
        moves = proposals.sparkSession.createDataFrame(moves).withColumn(
            "moved", lit(True)
        )
        assignments = proposals.join(broadcast(moves), move_keys, "left").selectExpr(
            "row", "size", "IF(moved, target, shard) AS shard"
        )
    return assignments


def _propose_moves(
    assignments: DataFrame,
    memberships: DataFrame,
    hot_keys: list[HotKeys],
    full_shards: list[int],
    iteration: int,
) -> DataFrame:
    """Compute each row's ``target`` shard, its ``gain`` and, if it requests a move, its ``lot``.

    A row counts itself as a neighbour and breaks ties by a hash of its groups, so all members of a
    group pick the same target instead of swapping shards. ``full_shards`` accept no rows in this
    iteration. After the first iteration some rows are skipped, which stops an evenly split group
    from oscillating between shards.
    """
    hot_rows, hot_groups = hot_keys
    members = skew_join(memberships, assignments, ["row"], left_hot=hot_rows)
    member_counts = members.groupBy("group", col("shard").alias("target")).count()
    is_current = col("target") == col("shard")
    has_capacity = ~col("target").isin(full_shards)
    candidates = (
        skew_join(members, member_counts, ["group"], left_hot=hot_groups)
        .groupBy("row", "size", "shard", "target")
        .agg(
            F.sum(col("count") - is_current.cast("int")).alias("neighbours"),
            F.max(xxhash64("group", "target")).alias("tie"),
        )
    )
    priority = struct(
        is_current | has_capacity,
        col("neighbours") + is_current.cast("int"),
        has_capacity,
        "tie",
    )
    current_neighbours = F.sum(when(is_current, col("neighbours")))
    best_targets = candidates.groupBy("row", "size", "shard").agg(
        max_by("target", priority).alias("target"),
        (max_by("neighbours", priority) - current_neighbours).alias("gain"),
    )
    bucket = pmod(
        xxhash64("row", lit(iteration)), _LOTS_PER_ROUTE * (5 if iteration else 4) // 4
    )
    return best_targets.withColumn(
        "lot", when(~is_current & (bucket < _LOTS_PER_ROUTE), bucket)
    )


def _approve_moves(
    requests: list, shard_loads: np.ndarray, capacity: float
) -> tuple[list[tuple], list[int]]:
    """Return the approved bucket moves and the shards that rejected at least one move.

    All moves are applied tentatively so that full shards can still swap buckets. Incoming moves
    with the lowest gain per byte are then rolled back for each shard that exceeds its quota.
    Updates ``shard_loads`` in place.
    """
    quotas = np.maximum(shard_loads, capacity)
    incoming = defaultdict(list)
    full_shards = set()
    for source, target, bucket, size, gain in requests:
        heapq.heappush(incoming[target], (gain / size, source, target, bucket, size))
        shard_loads[[source, target]] += -size, size
    while overloaded := np.flatnonzero(shard_loads > quotas).tolist():
        full_shards.update(overloaded)
        for shard in overloaded:
            _, source, target, _, size = heapq.heappop(incoming[shard])
            shard_loads[[source, target]] += size, -size
    return [move[1:4] for moves in incoming.values() for move in moves], sorted(
        full_shards
    )
