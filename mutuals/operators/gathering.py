"""Count mutual friends by exchanging compressed friend lists between partitions.

Each partition requests the lists of its users' friends. Requests are deduplicated, so a list is sent
at most once per partition, and responses arrive in request order. Paths are then generated and
counted within the partition's task, in small batches of users.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mutuals.operators.lists import BLOCK_SIZE, FriendLists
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
    serialize_messages,
    unpack,
)
from mutuals.operators.skew import HotKeys, rows_per_task, task_count
from mutuals.sources.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Multipliers on the per-task row budget. They set the approximate number of list entries a
# partition receives and the number of paths it expands per batch.
_ENTRIES_PER_ROW, _PATHS_PER_ROW = 80, 3


def gather_candidates(
    first: FriendLists,
    second: FriendLists,
    wide_users: HotKeys,
    n: int | None = None,
    people: DataFrame | None = None,
) -> DataFrame:
    """Compute the pairs of ``find_candidates`` on a single network, excluding ``wide_users``.

    Args:
        wide_users: High-fan-out users to skip. Must include every follower of a long list's owner.
        n: If set, keep each user's top ``n`` pairs by ``mutual_count`` and add ``rank``.
        people: One row per ``user_id``. Its other columns must be integers and are added as
            ``user_*`` and ``candidate_*``.
    """
    attr_cols = [] if people is None else people.drop("user_id").columns
    num_partitions = _estimate_partition_count(second)
    batch_size = _PATHS_PER_ROW * rows_per_task(first.blocks.sparkSession)
    local_rows = _build_local_rows(first, second, wide_users, people).withColumn(
        "part", partition_id_column("user_id", num_partitions)
    )

    def build_requests(role: str) -> DataFrame:
        def encode_requests(key, rows):
            requested_ids, _ = index_ids_by_partition(
                _lists(rows, role)[2], num_partitions
            )
            ids_by_receiver = split_by_receiver(
                requested_ids, partition_ids_for(requested_ids, num_partitions)
            )
            return serialize_messages(
                key[0].as_py(),
                (
                    (receiver, [np.diff(ids, prepend=0)])
                    for receiver, ids in ids_by_receiver
                ),
            )

        return group_by_partition(local_rows, num_partitions).applyInArrow(
            encode_requests, MESSAGE_SCHEMA
        )

    def serve_attributes(
        partition_id: int, rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        ids, attrs = _build_attribute_matrix(rows, attr_cols)
        responses = (
            (requester, attrs[:, _lookup_indices(ids, deltas.cumsum())])
            for requester, (deltas,) in deserialize_messages(messages)
        )
        return serialize_messages(partition_id, responses)

    def serve_lists(partition_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        owners, sizes, entries = _lists(rows, "answers")
        columns = [_delta_encode(entries, sizes)]
        if attrs := [
            arrays
            for _, arrays in deserialize_messages(messages.filter(pc.field("is_reply")))
        ]:
            columns += list(
                np.hstack(attrs)[:, index_ids_by_partition(entries, num_partitions)[1]]
            )
        sizes = np.append(sizes, 0)
        starts = _starts(sizes)

        def lookup_lists(ids: np.ndarray) -> list[np.ndarray]:
            owner_idx = _lookup_indices(owners, ids)
            entry_idx = _concat_ranges(starts[owner_idx], sizes[owner_idx])
            return [sizes[owner_idx], *(column[entry_idx] for column in columns)]

        requests = deserialize_messages(messages.filter(~pc.field("is_reply")))
        return serialize_messages(
            partition_id,
            (
                (requester, lookup_lists(deltas.cumsum()))
                for requester, (deltas,) in requests
            ),
        )

    def attach_local_state(
        partition_id: int, rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        (users, sizes, friends), (ids, attrs) = _lists(
            rows, "asks"
        ), _build_attribute_matrix(rows, attr_cols)
        local_state = serialize_messages(
            LOCAL_STATE,
            [
                (
                    partition_id,
                    [users, sizes, friends, *attrs[:, _lookup_indices(ids, users)]],
                )
            ],
        )
        return pa.concat_tables([local_state, messages.cast(local_state.schema)])

    output_attr_cols = [
        f"{role}_{name}" for role in ("user", "candidate") for name in attr_cols
    ]
    output_types = dict.fromkeys(
        ["user_id", "candidate_id", "mutual_count", *output_attr_cols], "BIGINT"
    )
    output_types |= {} if n is None else {"rank": "INT"}

    # Runs as a separate step because a grouped map function cannot stream its output in batches.
    def aggregate_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, messages in groupby(rows, itemgetter("part")):
            local_state, *responses = (
                row["contents"] for row in sorted(messages, key=itemgetter("sender"))
            )
            if responses:
                received = list(map(np.concatenate, zip(*map(unpack, responses))))
                for columns in _aggregate_paths(
                    unpack(local_state), received, num_partitions, batch_size, n
                ):
                    yield pa.record_batch(columns, list(output_types))

    messages = build_requests("asks").withColumn("is_reply", lit(False))
    if attr_cols:
        responses = process_partition_messages(
            local_rows, build_requests("answers"), num_partitions, serve_attributes
        )
        messages = messages.union(responses.withColumn("is_reply", lit(True)))
    partition_inputs = process_partition_messages(
        local_rows,
        process_partition_messages(local_rows, messages, num_partitions, serve_lists),
        num_partitions,
        attach_local_state,
    )
    return partition_inputs.mapInArrow(
        aggregate_partitions, ", ".join(map(" ".join, output_types.items()))
    )


def _estimate_partition_count(lists: FriendLists) -> int:
    """Estimate the partition count, assuming each list is requested about once per entry."""
    spark = lists.blocks.sparkSession
    entries_sent_sql = (
        f"sum(bigint(size(friends)) * least(size(friends), {BLOCK_SIZE}))"
    )
    entries_sent = lists.blocks.selectExpr(entries_sent_sql).first()[0] or 0
    min_partitions = entries_sent // (_ENTRIES_PER_ROW * rows_per_task(spark))
    return max(min_partitions, task_count(spark, lists.link_count))


def _build_local_rows(
    first: FriendLists,
    second: FriendLists,
    wide_users: HotKeys,
    people: DataFrame | None,
) -> DataFrame:
    """Flag blocks as requesters (``asks``) or responders (``answers``) and union in ``people``."""
    requesters = wide_users.with_size(first.blocks, first.owner, "load").selectExpr(
        "*", "load = 0 AS asks"
    )
    rows = (
        requesters if first is second else second.blocks.withColumn("asks", lit(False))
    )
    rows = second.long.with_size(rows, second.owner, "length")
    rows = rows.selectExpr("user_id", "friends", "asks", "length = 0 AS answers")
    if first is not second:
        rows = rows.union(requesters.selectExpr("user_id", "friends", "asks", "false"))
    rows = rows.where("asks OR answers")
    if people is None:
        return rows
    return rows.unionByName(people.dropna(subset="user_id"), allowMissingColumns=True)


def _aggregate_paths(
    local_state: list[np.ndarray],
    received: list[np.ndarray],
    num_partitions: int,
    batch_size: int,
    n: int | None,
) -> Iterator[list[np.ndarray | pa.Array]]:
    """Yield one partition's pairs as columns, processing about ``batch_size`` paths per batch.

    A user is never split across batches.
    """
    users, friend_counts, friends, *user_attrs = local_state
    sizes, deltas, *entry_attrs = received
    all_ids = np.concatenate([_entries(deltas, sizes), friends, users])
    ids, codes = np.unique(all_ids, return_inverse=True)
    entry_codes, friend_codes, user_codes = np.split(
        codes, [len(deltas), len(deltas) + len(friends)]
    )
    entry_idx_by_code = np.zeros(len(ids), np.int64)
    entry_idx_by_code[entry_codes] = np.arange(len(entry_codes))

    # Encode each pair as one integer key: user index * len(ids) + candidate index.
    user_keys = np.arange(len(users)) * len(ids)
    edge_keys = np.repeat(user_keys, friend_counts)
    via_idx = index_ids_by_partition(friends, num_partitions)[1]
    starts = _starts(sizes)[via_idx]
    lengths = sizes[via_idx]
    edge_offsets = _starts(np.append(friend_counts, 0))
    for _, user_batch in split_by_receiver(
        np.arange(len(users)), _starts(lengths)[edge_offsets[:-1]] // batch_size
    ):
        edge_slice = slice(
            edge_offsets[user_batch[0]], edge_offsets[user_batch[-1] + 1]
        )
        path_keys = np.repeat(edge_keys[edge_slice], lengths[edge_slice])
        path_keys += entry_codes[
            _concat_ranges(starts[edge_slice], lengths[edge_slice])
        ]
        pair_keys, counts = np.unique(path_keys, return_counts=True)
        excluded_keys = np.append(
            edge_keys[edge_slice] + friend_codes[edge_slice],
            user_keys[user_batch] + user_codes[user_batch],
        )
        is_eligible = np.ones(len(pair_keys) + 1, bool)
        is_eligible[_lookup_indices(pair_keys, excluded_keys)] = False
        (user_idx, candidate_idx), counts = (
            np.divmod(pair_keys[is_eligible[:-1]], len(ids)),
            counts[is_eligible[:-1]],
        )
        rank_cols = []
        if n is not None:
            rank = np.arange(1, len(user_idx) + 1) - np.searchsorted(user_idx, user_idx)
            top_idx = np.argsort(
                user_idx * (counts.max(initial=0) + 1) - counts, kind="stable"
            )[rank <= n]
            user_idx = user_idx[top_idx]
            candidate_idx = candidate_idx[top_idx]
            counts = counts[top_idx]
            rank_cols = [rank[rank <= n].astype(np.int32)]
        attrs = [
            *_take_nullable_attributes(user_attrs, user_idx),
            *_take_nullable_attributes(entry_attrs, entry_idx_by_code[candidate_idx]),
        ]
        yield [users[user_idx], ids[candidate_idx], counts, *attrs, *rank_cols]


def _lists(rows: pa.Table, role: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted owner ids, list sizes and flattened entries of blocks flagged ``role``."""
    blocks = rows.filter(pc.field(role)).sort_by("user_id")
    lengths = pc.list_value_length(blocks["friends"]).to_numpy()
    owners, sizes = np.unique(
        np.repeat(blocks["user_id"].to_numpy(), lengths), return_counts=True
    )
    return owners, sizes, pc.list_flatten(blocks["friends"]).to_numpy()


def _build_attribute_matrix(
    rows: pa.Table, attr_cols: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted user ids and a matrix with a column per user, plus one for unmatched ids.

    The matrix has one row per attribute, followed by a validity bitmask row (bit set if non-null).
    """
    people = rows.filter(pc.field("asks").is_null()).sort_by("user_id")
    attrs = np.zeros((len(attr_cols) + 1, len(people) + 1), np.int64)
    for i, name in enumerate(attr_cols):
        attrs[i, :-1] = people[name].fill_null(0).to_numpy()
        attrs[-1, :-1] |= people[name].is_valid().to_numpy().astype(np.int64) << i
    return people["user_id"].to_numpy(), attrs


def _take_nullable_attributes(
    attrs: list[np.ndarray], indices: np.ndarray
) -> Iterator[pa.Array]:
    """Yield each attribute of ``_build_attribute_matrix`` at ``indices``, restoring nulls."""
    if attrs:
        validity = attrs[-1][indices]
        for bit, values in enumerate(attrs[:-1]):
            yield pa.array(values[indices], mask=validity & (1 << bit) == 0)


def _lookup_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each lookup id in the sorted ``ids``, or ``len(ids)`` if not found."""
    indices = np.searchsorted(ids, lookup_ids)
    if len(ids):
        indices[ids.take(indices, mode="clip") != lookup_ids] = len(ids)
    return indices


def _starts(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - _starts(sizes), sizes) + np.arange(sizes.sum())


def _delta_encode(entries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Delta-encode the entries within each list. Decode with ``_entries``."""
    deltas = np.diff(entries, prepend=0)
    starts = _starts(sizes)
    deltas[starts] = entries[starts]
    return deltas


def _entries(deltas: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    prefix_sums = np.append(0, deltas).cumsum()
    return prefix_sums[1:] - np.repeat(prefix_sums[_starts(sizes)], sizes)
