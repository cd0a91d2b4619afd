"""Process Arrow batches in chunks so that memory usage is independent of partition size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BYTES_PER_BATCH = 1 << 20


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, max_end, "right")))
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(
    texts: pa.Array, prefix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each text and return the concatenated bytes and offsets. Nulls count as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    if prefix:
        texts = pc.binary_join_element_wise(prefix, texts, b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets or bytes(4), np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    added_ddl: str,
    *,
    keep_inputs: bool = True,
    step: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Add columns computed from ``input_cols``, replacing existing columns of the same name.

    ``compute`` receives one Arrow array per input column, in chunks of about ``step`` bytes or
    elements of the first input. It must return one sequence per field of the ``added_ddl`` schema.
    """
    added_schema = StructType.fromDDL(added_ddl)
    base_df = df.drop(*added_schema.names, *(() if keep_inputs else input_cols))
    dropped = {name.lower() for name in df.columns} - {
        name.lower() for name in base_df.columns
    }
    base_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped
    ]
    input_indices = [
        [name.lower() for name in df.columns].index(name.lower()) for name in input_cols
    ]
    added_types = to_arrow_schema(added_schema).types

    # Use positional column names because Arrow functions reject dotted or duplicate names.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    schema = StructType(
        [*(positional_df.schema[i] for i in base_indices), *added_schema]
    )
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(get_lengths(batch[input_indices[0]]), step):
                chunk = batch[row_slice]
                computed = map(
                    _as_arrow, compute(*(chunk[i] for i in input_indices)), added_types
                )
                yield pa.record_batch(
                    [*(chunk[i] for i in base_indices), *computed], names
                )
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return positional_df.mapInArrow(process_batches, schema).toDF(
        *base_df.columns, *added_schema.names
    )


def _as_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
