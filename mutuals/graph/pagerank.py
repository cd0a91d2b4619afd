"""PageRank for every account in the directed graph.

Edges are partitioned once, and each partition records the vertex order of its incoming messages.
Each iteration then shuffles values without ids: one per source partition and destination vertex.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from mutuals.operators.lists import FriendLists, friend_lists
from mutuals.operators.parts import (
    LOCAL_STATE,
    MESSAGE_SCHEMA,
    index_ids_by_partition,
    group_by_partition,
    process_partition_messages,
    split_by_receiver,
    partition_id_column,
    partition_ids_for,
    deserialize_messages,
    pack,
    serialize_messages,
    unpack,
)
from mutuals.operators.skew import rows_per_task, task_count
from mutuals.sources.scratch import LoopState, materialize
from mutuals.sources.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Must be even, so that a rank oscillating within an isolated pair is compared at the same phase.
_ITERATIONS_PER_CHECKPOINT = 6

# Edges are stored in arrays, so a partition fits this many edges for each row of its row budget.
_LINKS_PER_ROW = 10


class _PartitionLayout(NamedTuple):
    """A partition's graph structure and routing table, which are constant across iterations.

    Attributes:
        is_home: Per vertex, 0 if this partition holds only an extra shard of its adjacency list.
        friend_counts: Per vertex, the total out-degree across all shards.
        walkers: Per edge, ordered by destination, the local index of the source vertex.
        link_counts: Per destination vertex, the number of edges to it in this partition.
        sent_gaps: Per outgoing value, the delta-encoded index of its destination vertex.
        sent_counts: Per receiving partition, the number of values sent to it.
        received_gaps: Per incoming value, the delta-encoded local index of its vertex.
    """

    is_home: np.ndarray
    friend_counts: np.ndarray
    walkers: np.ndarray
    link_counts: np.ndarray
    sent_gaps: np.ndarray
    sent_counts: np.ndarray
    received_gaps: np.ndarray


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Compute the PageRank of each id (Page et al., 1999).

    Teleports, including those from dangling vertices, are uniform and only scale the result. Each
    vertex therefore gains one unit of rank per iteration, dangling mass is dropped, and ranks are
    normalised once at the end. The error decays by ``damping`` per iteration, so the latest change
    gives an estimate of the maximum relative error. Iteration stops once that is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = links.sparkSession
    adjacency = friend_lists(links).with_friend_counts()
    min_partitions = adjacency.link_count // (_LINKS_PER_ROW * rows_per_task(spark))
    num_partitions = max(
        min_partitions, task_count(spark, adjacency.link_count // _LINKS_PER_ROW)
    )
    partitions = _build_partitions(
        adjacency, num_partitions, even_start=1 / (1 - damping)
    )
    layouts = partitions.select("part", "layout")
    saved = partitions

    def send_initial_messages(part: int, own: pa.Table, mail: pa.Table) -> pa.Table:
        return _build_messages(part, _unpack_layout(own), _values(mail)[0], damping)

    def propagate_ranks(part: int, own: pa.Table, mail: pa.Table) -> pa.Table:
        layout = _unpack_layout(own)
        return _build_messages(
            part, layout, _aggregate_visits(layout, _values(mail)), damping
        )

    state = LoopState("pagerank")
    error_decay = damping**_ITERATIONS_PER_CHECKPOINT
    while True:
        previous_visits = saved.selectExpr(
            "part", f"{LOCAL_STATE} AS sender", "visits AS contents"
        )
        mail = process_partition_messages(
            layouts, previous_visits, num_partitions, send_initial_messages
        )
        for _ in range(_ITERATIONS_PER_CHECKPOINT - 1):
            mail = process_partition_messages(
                layouts, mail, num_partitions, propagate_ranks
            )
        schema = "part INT, visits BINARY, total DOUBLE, change DOUBLE"
        current_visits = process_partition_messages(
            layouts,
            mail.union(previous_visits),
            num_partitions,
            _update_partition,
            schema,
        )
        saved, metrics = state.save(
            current_visits, total=F.sum("total"), change=F.max("change")
        )
        if (metrics["change"] or 0) * error_decay / (1 - error_decay) <= tolerance:
            vertices = partitions.select("part", "people")
            ranks = process_partition_messages(
                vertices,
                saved,
                num_partitions,
                _unpack_visits,
                "user_id BIGINT, visits DOUBLE",
            )
            return ranks.select(
                "user_id", (col("visits") / metrics["total"]).alias("pagerank")
            )


def _build_partitions(
    adjacency: FriendLists, num_partitions: int, even_start: float
) -> DataFrame:
    """Build one row per partition with its packed ``people``, ``layout`` and initial ``visits``.

    Long adjacency lists are sharded over consecutive partitions; each gets all of the vertex's messages.
    """
    max_rows_per_task = rows_per_task(adjacency.blocks.sparkSession)

    def count_shards(length_col: str) -> Column:
        return expr(
            f"least({length_col} div {max_rows_per_task} + 1, {num_partitions})"
        )

    def build_routing_messages(key, table):
        part = key[0].as_py()
        user_ids = table["user_id"].to_numpy()
        friend_ids = table["friend_id"]
        src_ids, first_edge_indices, src_indices = np.unique(
            user_ids, return_index=True, return_inverse=True
        )
        replica_ids = src_ids[partition_ids_for(src_ids, num_partitions) != part]
        dst_ids, dst_indices = index_ids_by_partition(
            np.append(friend_ids.to_numpy(), replica_ids), num_partitions
        )
        dst_indices = dst_indices[: len(user_ids)]
        replica_counts = np.ones(len(dst_ids), np.int64)
        replica_counts[dst_indices] = table["copies"].to_numpy()
        send_indices = np.repeat(np.arange(len(dst_ids)), replica_counts)
        shard_offsets = np.arange(len(send_indices)) - np.searchsorted(
            send_indices, send_indices
        )
        receivers = (
            partition_ids_for(dst_ids[send_indices], num_partitions) + shard_offsets
        ) % num_partitions
        order = np.argsort(receivers, kind="stable")
        local_state = [
            src_ids,
            table["friend_count"].to_numpy()[first_edge_indices],
            src_indices[np.lexsort((src_indices, dst_indices))],
            np.bincount(dst_indices, minlength=len(dst_ids)),
            np.diff(send_indices[order], prepend=0),
            np.bincount(receivers),
        ]
        batches = split_by_receiver(dst_ids[send_indices[order]], receivers[order])
        id_messages = serialize_messages(
            part, ((receiver, [np.diff(ids, prepend=0)]) for receiver, ids in batches)
        )
        return pa.concat_tables(
            [serialize_messages(LOCAL_STATE, [(part, local_state)]), id_messages]
        )

    def build_layout(key, mail):
        part = key[0].as_py()
        messages = dict(deserialize_messages(mail))
        empty = np.zeros(0, np.int64)
        src_ids, out_degrees, src_indices, *routing_arrays = messages.pop(
            LOCAL_STATE, [empty] * 6
        )
        received_ids = [deltas.cumsum() for (deltas,) in messages.values()]
        ids, local_indices = np.unique(
            np.concatenate([src_ids, *received_ids]), return_inverse=True
        )
        is_home = (partition_ids_for(ids, num_partitions) == part).astype(np.int64)
        friend_counts = np.zeros_like(ids)
        friend_counts[local_indices[: len(src_ids)]] = out_degrees
        received_gaps = np.diff(local_indices[len(src_ids) :], prepend=0)
        return _build_partition_row(
            part,
            people=pack([ids, is_home]),
            layout=pack(
                _PartitionLayout(
                    is_home,
                    friend_counts,
                    local_indices[src_indices],
                    *routing_arrays,
                    received_gaps,
                )
            ),
            visits=pack([np.full(len(ids), even_start).view(np.int64)]),
        )

    edges = adjacency.long.with_size(adjacency.edges(), ["user_id"], "own_length")
    salt = pmod(xxhash64("friend_id"), count_shards("own_length"))
    partitioned_edges = adjacency.long.with_size(
        edges, ["friend_id"], "onward_length"
    ).select(
        ((partition_id_column("user_id", num_partitions) + salt) % num_partitions)
        .cast("int")
        .alias("part"),
        "user_id",
        "friend_id",
        "friend_count",
        count_shards("onward_length").alias("copies"),
    )
    routing_messages = group_by_partition(
        partitioned_edges, num_partitions
    ).applyInArrow(build_routing_messages, MESSAGE_SCHEMA)
    schema = "part INT, people BINARY, layout BINARY, visits BINARY"
    return materialize(
        group_by_partition(routing_messages, num_partitions).applyInArrow(
            build_layout, schema
        ),
        "pagerank-layout",
    )


def _build_messages(
    part: int, layout: _PartitionLayout, visits: np.ndarray, damping: float
) -> pa.Table:
    """Build a partition's outgoing messages, summing rank contributions per destination vertex."""
    contributions = damping * visits / np.maximum(layout.friend_counts, 1)
    dst_indices = np.repeat(np.arange(len(layout.link_counts)), layout.link_counts)
    dst_totals = np.bincount(
        dst_indices, contributions[layout.walkers], len(layout.link_counts)
    )
    receivers = np.repeat(np.arange(len(layout.sent_counts)), layout.sent_counts)
    batches = split_by_receiver(
        dst_totals[layout.sent_gaps.cumsum()].view(np.int64), receivers
    )
    return serialize_messages(
        part, ((receiver, [values]) for receiver, values in batches)
    )


def _aggregate_visits(layout: _PartitionLayout, values: list[np.ndarray]) -> np.ndarray:
    """Return each local vertex's unnormalised rank: 1 plus the sum of its incoming contributions."""
    contributions = np.concatenate([np.zeros(0), *values])
    return 1.0 + np.bincount(
        layout.received_gaps.cumsum(), contributions, len(layout.is_home)
    )


def _update_partition(part: int, own: pa.Table, mail: pa.Table) -> pa.Table:
    layout, (previous_visits, *values) = _unpack_layout(own), _values(mail)
    visits = _aggregate_visits(layout, values)
    total = visits[layout.is_home == 1].sum()
    max_change = (abs(visits - previous_visits) / visits).max()
    return _build_partition_row(
        part, visits=pack([visits.view(np.int64)]), total=total, change=max_change
    )


def _unpack_visits(part: int, own: pa.Table, saved: pa.Table) -> pa.Table:
    (ids, is_home), (visits,) = unpack(own["people"][0].as_py()), unpack(
        saved["visits"][0].as_py()
    )
    return pa.table({"user_id": ids, "visits": visits.view(np.float64)}).filter(
        is_home == 1
    )


def _unpack_layout(own: pa.Table) -> _PartitionLayout:
    return _PartitionLayout(*unpack(own["layout"][0].as_py()))


def _values(mail: pa.Table) -> list[np.ndarray]:
    return [values.view(np.float64) for _, (values,) in deserialize_messages(mail)]


def _build_partition_row(part: int, **values: bytes | float) -> pa.Table:
    columns = {name: [value] for name, value in values.items()}
    return pa.table({"part": pa.array([part], pa.int32()), **columns})
