"""Multiply two blocks of a sparse document-by-shingle matrix within a single task.

A tile holds the rows of two blocks, or of one block for a self-comparison. Each row has its
``block``, its size ``n_shingles``, its potentially shared ``shingles``, and a ``weight`` giving the
number of documents it represents.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mutuals.llm.batches import get_lengths, concat_ranges, batch_slices

# A column with more entries than this is cheaper to multiply as part of a dense panel.
_SPARSE_ENTRIES = 32
_PRODUCTS_PER_BATCH = 1 << 20


def count_overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    (left_columns, left_rows), (right_columns, right_rows) = _sort_entries_by_column(
        left
    ), _sort_entries_by_column(right)
    starts = np.searchsorted(right_columns, left_columns)
    match_counts = np.searchsorted(right_columns, left_columns, "right") - starts

    dense_columns = np.unique(left_columns[match_counts > _SPARSE_ENTRIES])
    left_panel = _build_dense_panel(left_columns, left_rows, len(left), dense_columns)
    overlaps = (
        left_panel
        @ _build_dense_panel(right_columns, right_rows, len(right), dense_columns).T
    ).astype(np.int64)

    match_counts[match_counts > _SPARSE_ENTRIES] = 0
    for batch in batch_slices(match_counts, _PRODUCTS_PER_BATCH):
        row_offsets = np.repeat(left_rows[batch] * len(right), match_counts[batch])
        np.add.at(
            overlaps.reshape(-1),
            row_offsets + right_rows[concat_ranges(starts[batch], match_counts[batch])],
            1,
        )
    return overlaps


def linked_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile's similar pairs as ``doc_id``, ``other_id``, ``n_shared`` and ``n_union``."""
    left_idx, right_idx, overlaps = _find_tile_links(tile, threshold)
    sizes = tile["n_shingles"].to_numpy()
    return pa.table(
        {
            "doc_id": tile["doc_id"].take(left_idx),
            "other_id": tile["doc_id"].take(right_idx),
            "n_shared": overlaps,
            "n_union": sizes[left_idx] + sizes[right_idx] - overlaps,
        }
    )


def spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked ``row`` with its component ``root`` and ``links`` count in the tile."""
    left_idx, right_idx, _ = _find_tile_links(tile, threshold)
    root = np.arange(len(tile))
    while (root[left_idx] != root[right_idx]).any():
        endpoint_roots = np.stack([root[left_idx], root[right_idx]])
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]

    weights = tile["weight"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left_idx, weights[right_idx])
    np.add.at(link_counts, right_idx, weights[left_idx])
    rows = pa.table(
        {"row": tile["row"], "root": tile["row"].take(root), "links": link_counts}
    )
    return rows.filter(link_counts > 0)


def _find_tile_links(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile row indices and overlap of each pair that meets the threshold."""
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("low_block", "high_block")
    )
    sets = tile["shingles"].combine_chunks()
    sizes = tile["n_shingles"].to_numpy()
    overlaps = count_overlaps(sets.take(left), sets.take(right))
    numerator, denominator = threshold.as_integer_ratio()
    is_match = overlaps * (numerator + denominator) >= numerator * np.add.outer(
        sizes[left], sizes[right]
    )
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    left_idx, right_idx = np.nonzero(np.triu(is_match, 1) if is_diagonal else is_match)
    return left[left_idx], right[right_idx], overlaps[left_idx, right_idx]


def _sort_entries_by_column(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    columns = sets.flatten().to_numpy()
    order = np.argsort(columns)
    return columns[order], np.repeat(np.arange(len(sets)), get_lengths(sets))[order]


def _build_dense_panel(
    columns: np.ndarray, rows: np.ndarray, row_count: int, dense_columns: np.ndarray
) -> np.ndarray:
    starts = np.searchsorted(columns, dense_columns)
    counts = np.searchsorted(columns, dense_columns, "right") - starts
    panel = np.zeros((row_count, len(dense_columns)), np.float32)
    panel[
        rows[concat_ranges(starts, counts)],
        np.repeat(np.arange(len(dense_columns)), counts),
    ] = 1
    return panel
