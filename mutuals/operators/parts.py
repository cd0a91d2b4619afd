"""Partition users and exchange compressed arrays between partitions instead of rows.

Shuffling a row costs several times as much as the values it holds. Each message batches all data
from one partition to another, and can omit ids when both sides know the order of the values.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr

from mutuals.sources.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MESSAGE_SCHEMA = "part INT, sender INT, contents BINARY"

# Sentinel sender id for messages that carry a partition's own state.
LOCAL_STATE = -1

_PRIME = 2**31 - 1
_FACTOR = 48_271
_CODEC = "zstd"

Message = tuple[int, Sequence[np.ndarray]]


def partition_id_column(id_col: str, num_partitions: int) -> Column:
    """Return a column expression that hashes ``id_col`` to a partition id."""
    return expr(
        f"int(pmod(bigint({id_col}), {_PRIME}) * {_FACTOR} % {_PRIME} % {num_partitions})"
    )


def partition_ids_for(ids: np.ndarray, num_partitions: int) -> np.ndarray:
    """Compute the same partition ids as ``partition_id_column`` in NumPy, for use inside tasks."""
    return ids % _PRIME * _FACTOR % _PRIME % num_partitions


def group_by_partition(df: DataFrame, num_partitions: int) -> GroupedData:
    """Repartition and group by ``part`` so that each group runs in its own task."""
    return df.repartitionById(num_partitions, "part").groupBy("part")


def process_partition_messages(
    local_df: DataFrame,
    messages_df: DataFrame,
    num_partitions: int,
    handler: Callable,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``handler`` to each partition's id, local rows and incoming messages.

    A query shuffles the same ``local_df`` only once, regardless of the number of message rounds.
    """

    def apply_handler(key, rows, messages):
        return handler(key[0].as_py(), rows, messages)

    return (
        group_by_partition(local_df, num_partitions)
        .cogroup(group_by_partition(messages_df, num_partitions))
        .applyInArrow(apply_handler, schema)
    )


def index_ids_by_partition(
    ids: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids sorted by (partition, id) and each input id's index in that array."""
    unique_ids, inverse_indices = np.unique(ids, return_inverse=True)
    order = np.argsort(partition_ids_for(unique_ids, num_partitions), kind="stable")
    return unique_ids[order], np.argsort(order)[inverse_indices]


def split_by_receiver(
    values: np.ndarray, receivers: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each unique receiver with its slice of ``values``. ``receivers`` must be sorted."""
    unique_receivers, start_indices = np.unique(receivers, return_index=True)
    return zip(unique_receivers.tolist(), np.split(values, start_indices[1:]))


def serialize_messages(sender: int, messages: Iterable[Message]) -> pa.Table:
    """Serialize (receiver, arrays) pairs into an Arrow table matching ``MESSAGE_SCHEMA``."""
    rows = [
        {"part": receiver, "sender": sender, "contents": pack(arrays)}
        for receiver, arrays in messages
    ]
    schema = pa.schema(
        {"part": pa.int32(), "sender": pa.int32(), "contents": pa.binary()}
    )
    return pa.Table.from_pylist(rows, schema)


def deserialize_messages(messages: pa.Table) -> Iterator[Message]:
    """Yield a (sender, arrays) pair for each message, ordered by sender."""
    for row in messages.sort_by("sender").to_pylist():
        yield row["sender"], unpack(row["contents"])


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Compress arrays of 64-bit integers.

    Each array has its minimum subtracted (frame-of-reference encoding) and is split into eight byte
    planes. The planes are compressed separately, so near-constant ones take very little space.
    """
    header = [len(arrays)]
    frame_sizes = []
    frames = []
    for array in arrays:
        min_value = array.min() if len(array) else 0
        header += [len(array), min_value]
        for plane in (array - min_value).view(np.uint8).reshape(-1, 8).T.copy():
            frames.append(
                pa.compress(plane, _CODEC, asbytes=True) if plane.any() else b""
            )
            frame_sizes.append(len(frames[-1]))
    return b"".join(
        [np.array(header, np.int64), np.array(frame_sizes, np.int32), *frames]
    )


def unpack(contents: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack`` into the original arrays."""
    num_arrays = int(np.frombuffer(contents, np.int64, 1)[0])
    header = np.frombuffer(contents, np.int64, 2 * num_arrays, 8).reshape(num_arrays, 2)
    frame_sizes = np.frombuffer(
        contents, np.int32, 8 * num_arrays, 8 + header.nbytes
    ).reshape(num_arrays, 8)
    arrays = []
    offset = 8 + header.nbytes + frame_sizes.nbytes
    for (length, min_value), plane_sizes in zip(header.tolist(), frame_sizes.tolist()):
        planes = np.zeros((length, 8), np.uint8)
        for byte_index, size in enumerate(plane_sizes):
            if size:
                plane = pa.decompress(contents[offset : offset + size], length, _CODEC)
                planes[:, byte_index], offset = (
                    np.frombuffer(plane, np.uint8),
                    offset + size,
                )
        arrays.append(planes.view(np.int64).ravel() + min_value)
    return arrays
