"""Vectorized phrase matching by posting list intersection within one index segment."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mutuals.llm.batches import (
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    batch_slices,
)
from mutuals.llm.words import SPLIT_ON_ASCII_SYMBOLS, Words

_MISSING_WORD = -1
_SENTINEL_POSITION = 1 << 31
_CANDIDATES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Windows:
    """The distinct word windows of a set of items, stored as rows of indices into ``terms``.

    Window ``w`` occurs in the items ``owners[offsets[w]:offsets[w + 1]]``, given as indices into
    ``item_ids``.
    """

    terms: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "Windows":
        """Build each item's sliding windows of ``width`` words. A shorter item forms one window."""
        if width < 1:
            raise ValueError(f"A window needs at least one word, not {width}")
        tokenized = Words.split(items["text"].combine_chunks(), SPLIT_ON_ASCII_SYMBOLS)
        terms = tokenized.terms()
        item_ids = items["item_id"].combine_chunks().dictionary_encode("encode")
        window_counts = np.maximum(tokenized.counts - width + 1, tokenized.counts > 0)
        starts = concat_ranges(tokenized.offsets[:-1], window_counts)
        ends = np.repeat(tokenized.offsets[1:], window_counts)
        term_ids = np.append(terms.indices.to_numpy(), np.int32(_MISSING_WORD))
        columns = [
            term_ids[np.where(starts + k < ends, starts + k, -1)] for k in range(width)
        ]
        words, window_idx = np.unique(
            np.column_stack(columns), axis=0, return_inverse=True
        )
        window_item_keys = np.unique(
            window_idx.ravel() << 32
            | np.repeat(item_ids.indices.to_numpy(), window_counts)
        )
        offsets = lengths_to_offsets(np.bincount(window_item_keys >> 32))
        return cls(
            terms.dictionary,
            words,
            item_ids.dictionary,
            window_item_keys.astype(np.int32),
            offsets,
        )


@dataclass(frozen=True)
class Postings:
    """A segment's posting lists, packed into one sorted array of ``term << 32 | position``."""

    keys: np.ndarray
    offsets: np.ndarray
    document_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        terms: pa.ChunkedArray,
        positions: pa.ChunkedArray,
        term_count: int,
        document_offsets: np.ndarray,
    ) -> "Postings":
        """Pack the posting lists of ``terms``, a subset of the term ids below ``term_count``."""
        order = np.argsort(terms.to_numpy())
        posting_lists = positions.take(order).combine_chunks()
        keys = np.repeat(terms.to_numpy()[order] << 32, get_lengths(posting_lists))
        keys = np.append(keys | posting_lists.flatten().to_numpy(), term_count << 32)
        return cls(
            keys,
            np.searchsorted(keys, np.arange(term_count + 1) << 32),
            document_offsets,
        )

    def next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the position, or ``_SENTINEL_POSITION``."""
        base = terms.astype(np.int64) << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base | positions)] - base,
            _SENTINEL_POSITION,
        )


def find_passages(postings: Postings, windows: Windows, slop: int) -> np.ndarray:
    """Return the item, exact-match flag, first and last position and match count of each passage."""
    term_freqs = np.append(np.diff(postings.offsets), _SENTINEL_POSITION).astype(
        np.uint32
    )[windows.words]
    candidate_windows = np.flatnonzero(term_freqs.min(axis=1))
    term_freqs = term_freqs[candidate_windows]
    item_counts = np.diff(windows.offsets)
    costs = term_freqs.min(axis=1) * item_counts[candidate_windows] * (slop + 1)

    passages = np.empty((5, 0), np.int64)
    for batch_slice in batch_slices(costs, _CANDIDATES_PER_BATCH):
        words = windows.words[candidate_windows[batch_slice]]
        window_idx, first = _intersect_postings(
            postings, words, np.argsort(term_freqs[batch_slice], axis=1), slop
        )
        window_idx, first, last, is_exact = _filter_ordered_matches(
            postings, words, window_idx, first, slop
        )
        window_idx = candidate_windows[batch_slice][window_idx]
        item_idx = windows.owners[
            concat_ranges(windows.offsets[window_idx], item_counts[window_idx])
        ]
        matches = np.repeat(
            [is_exact, first, last, np.ones_like(last)], item_counts[window_idx], axis=1
        )
        passages = _merge_spans(np.hstack([passages, np.vstack([item_idx, matches])]))
    return passages


def _intersect_postings(
    postings: Postings, words: np.ndarray, rarest_first: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows and start positions where every word is within ``slop`` of its offset."""
    offset = rarest_first[:, 0]
    term_ids = words[np.arange(len(words)), offset]
    term_freqs = np.diff(postings.offsets)[term_ids]
    window_idx = np.repeat(np.arange(len(words)), term_freqs)
    start = (
        postings.keys[concat_ranges(postings.offsets[term_ids], term_freqs)].astype(
            np.int32
        )
        - offset[window_idx]
    )
    shifted_starts = start[:, None] - np.arange(slop + 1)
    candidates = (window_idx[:, None] << 32 | shifted_starts)[shifted_starts >= 0]
    window_idx, start = np.divmod(
        np.unique(candidates) if slop else candidates, 1 << 32
    )

    for offsets in rarest_first.T[1:]:
        offset = offsets[window_idx]
        term_ids = words[window_idx, offset]
        within_slop = (
            postings.next_position(term_ids, start + offset) <= start + offset + slop
        )
        window_idx, start = (
            values[within_slop | (term_ids == _MISSING_WORD)]
            for values in (window_idx, start)
        )
    return window_idx, start


def _filter_ordered_matches(
    postings: Postings,
    words: np.ndarray,
    window_idx: np.ndarray,
    first: np.ndarray,
    slop: int,
) -> list[np.ndarray]:
    """Keep the candidates whose words occur in order, within ``slop`` and in a single document."""
    last, gaps = first, np.zeros_like(first)
    for column in words.T[1:]:
        term_ids = column[window_idx]
        next_positions = np.where(
            term_ids == _MISSING_WORD, last, postings.next_position(term_ids, last + 1)
        )
        last, gaps = next_positions, gaps + np.maximum(next_positions - last - 1, 0)
    document_ends = postings.document_offsets
    in_same_document = (
        last < document_ends[np.searchsorted(document_ends, first, "right")]
    )
    is_match = (
        (postings.next_position(words[window_idx, 0], first) == first)
        & (gaps <= slop)
        & in_same_document
    )
    return [values[is_match] for values in (window_idx, first, last, gaps == 0)]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans that share the same item and exact-match flag."""
    if not spans.size:
        return spans
    group_key = (2 * spans[0] + spans[1]) << 32
    order = np.argsort(group_key | spans[2])
    group_key, (item_idx, is_exact, first, last, match_counts) = (
        group_key[order],
        spans[:, order],
    )
    running_max_end = np.maximum.accumulate(group_key | last)
    start_idx = np.flatnonzero(
        np.append(True, (group_key | first)[1:] > running_max_end[:-1])
    )
    aggregates = np.maximum.reduceat(last, start_idx), np.add.reduceat(
        match_counts, start_idx
    )
    return np.array(
        [item_idx[start_idx], is_exact[start_idx], first[start_idx], *aggregates]
    )
