"""Vectorized segmentation of strings into vocabulary pieces.

An Aho-Corasick automaton over the pieces scans each string once. At every position its output links
give all the pieces that end there, and each of them relaxes the best score up to that position. For
a unigram model, the best path matches SentencePiece's segmentation.

A BPE model's scores are merge ranks, so maximizing their sum does not reproduce BPE. Instead, a
piece may extend a path only if no merge would cross its boundary with the previous piece. Exactly
one path satisfies this everywhere, so the same pass yields SentencePiece's ids for BPE models too.
"""

import sys
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, partial
from itertools import pairwise

import numpy as np

from mutuals.llm.batches import lengths_to_offsets, concat_ranges

UNKNOWN_ID = 0

_UNKNOWN_PENALTY = 10.0
_CACHE_SLOTS = 1_572_869


class PieceSearch:
    """An Aho-Corasick automaton over scored pieces, which get ids from 1 in input order.

    Out-of-vocabulary characters map to ``UNKNOWN_ID``.
    """

    def __init__(self, scores: Mapping[str, float], follow_merges: bool):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores, 1)}
        self._lengths = np.array([1, *map(len, scores)])
        self._scores = np.array(
            [min(scores.values()) - _UNKNOWN_PENALTY, *scores.values()]
        )
        self._merges = _MergeOrder(scores, piece_ids) if follow_merges else None
        self._inside = _PairTable(
            {pair: 1 for piece in scores for pair in pairwise(map(ord, piece))}
        )

        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._edges = _PairTable(
            {(states[p[:-1]], ord(p[-1])): states[p] for p in prefixes[1:]}
        )
        failures, outputs = [0], [[UNKNOWN_ID]]
        for prefix in prefixes[1:]:
            suffixes = (prefix[start:] for start in range(1, len(prefix) + 1))
            failures.append(
                next(states[suffix] for suffix in suffixes if suffix in states)
            )
            exact_match = [piece_ids[prefix]] if prefix in piece_ids else []
            outputs.append(
                exact_match
                if exact_match and len(prefix) == 1
                else outputs[failures[-1]] + exact_match
            )
        self._failures = np.array(failures)
        self._outputs = np.concatenate(outputs)
        self._output_counts = np.array(list(map(len, outputs)))
        self._output_starts = lengths_to_offsets(self._output_counts)

    def segment(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids and their end positions for the code point strings delimited by ``offsets``."""
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = self._is_inside(characters[:-1], characters[1:]) == 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        longest_first = np.argsort(-np.diff(boundaries), kind="stable")
        starts = boundaries[longest_first]
        lengths = np.diff(boundaries)[longest_first]

        # Each string has a lattice node before its first character, and one after each character.
        start_nodes = starts + longest_first
        best_pieces = self._viterbi(characters, starts, lengths, start_nodes)
        pieces = np.full(len(characters), -1)
        remaining = lengths
        while len(remaining):
            pieces[starts + remaining - 1] = last_pieces = best_pieces[
                start_nodes + remaining
            ]
            remaining = remaining - self._lengths[last_pieces]
            starts = starts[remaining > 0]
            start_nodes = start_nodes[remaining > 0]
            remaining = remaining[remaining > 0]
        ends = np.flatnonzero(pieces >= 0)
        return pieces[ends], ends

    def _viterbi(
        self,
        characters: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        start_nodes: np.ndarray,
    ) -> np.ndarray:
        """Return the last piece of the best path to each node, preferring the longer piece on ties."""
        best_scores = np.zeros(len(characters) + len(starts))
        best_pieces = np.full(len(best_scores), UNKNOWN_ID)
        states = np.zeros_like(starts)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for position, count in enumerate(active_counts.tolist()):
            states = self._next_state(
                states[:count], characters[starts[:count] + position]
            )
            output_counts = self._output_counts[states]
            nodes = start_nodes[:count] + (position + 1)
            pieces = self._outputs[
                concat_ranges(self._output_starts[states], output_counts)
            ]
            targets = nodes.repeat(output_counts)
            sources = targets - self._lengths[pieces]
            path_scores = best_scores[sources] + self._scores[pieces]
            if self._merges:
                path_scores[self._stay_apart(best_pieces[sources], pieces) == 0] = (
                    -np.inf
                )
            best_scores[nodes] = -np.inf
            np.maximum.at(best_scores, targets, path_scores)
            is_best = path_scores == best_scores[targets]
            best_pieces[targets[is_best]] = pieces[is_best]
        return best_pieces

    @cached_property
    def _next_state(self) -> Callable:
        return _memoize(partial(_advance_states, self._edges, self._failures))

    @cached_property
    def _is_inside(self) -> Callable:
        return _memoize(self._inside)

    @cached_property
    def _stay_apart(self) -> Callable:
        return _memoize(self._merges.stay_apart)


class _MergeOrder:
    """The BPE merge sequence of each piece: highest-scoring pair first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float], piece_ids: Mapping[str, int]):
        def iter_merge_steps(piece: str) -> Iterator[tuple[float, int, int]]:
            symbols = list(piece)
            while True:
                merge_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-np.inf)
                yield best_score, piece_ids.get(symbols[0], UNKNOWN_ID), piece_ids.get(
                    symbols[-1], UNKNOWN_ID
                )
                if best_score == -np.inf:
                    return
                i = merge_scores.index(best_score)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

        histories = [
            [(-np.inf, UNKNOWN_ID, UNKNOWN_ID)],
            *(list(iter_merge_steps(piece)) for piece in scores),
        ]
        self._starts = lengths_to_offsets(list(map(len, histories)))
        all_steps = (step for history in histories for step in history)
        self._next, self._first, self._last = map(np.array, zip(*all_steps))
        self._scores = np.array([-np.inf, *scores.values()])
        splits = (
            (piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))
        )
        self._joined = _PairTable(
            {
                (piece_ids[left], piece_ids[right]): piece_ids[left + right]
                for left, right in splits
                if left in piece_ids and right in piece_ids
            }
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE fully forms both adjacent pieces without merging across their boundary."""
        is_valid = self._first[self._starts[right + 1] - 1] == right
        pair_idx = np.arange(len(is_valid))
        left = self._starts[left]
        right = self._starts[right]
        while len(pair_idx):
            boundary_score = self._scores[
                self._joined(self._last[left], self._first[right])
            ]
            left_score = self._next[left]
            right_score = self._next[right]
            is_valid[pair_idx] &= (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            is_active = is_valid[pair_idx] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid


class _PairTable:
    """A vectorized lookup table keyed by integer pairs. Missing keys map to 0."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        rows = sorted(
            (left << 32 | right, value) for (left, right), value in entries.items()
        )
        self._keys, self._values = np.array([*rows, (sys.maxsize, 0)]).T.copy()

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._values[indices], 0)


def _advance_states(
    edges: _PairTable, failures: np.ndarray, states: np.ndarray, characters: np.ndarray
) -> np.ndarray:
    """Advance each state by one character, following failure links until a transition matches."""
    next_states = edges(states, characters)
    while len(failed := np.flatnonzero((next_states == 0) & (states != 0))):
        states[failed] = failures[states[failed]]
        next_states[failed] = edges(states[failed], characters[failed])
    return next_states


def _memoize(func: Callable) -> Callable:
    """Wrap a vectorized function of integer pairs in a fixed-size, direct-mapped cache."""
    cache_keys = np.zeros(_CACHE_SLOTS, np.int64)
    cache_values = np.zeros(_CACHE_SLOTS, np.int32)

    def wrapper(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right + 1
        slots = keys % _CACHE_SLOTS
        results = cache_values[slots].astype(np.int64)
        if (is_miss := cache_keys[slots] != keys).any():
            new_keys, inverse = np.unique(keys[is_miss], return_inverse=True)
            values = func(*np.divmod(new_keys - 1, 1 << 32))
            (
                cache_keys[new_keys % _CACHE_SLOTS],
                cache_values[new_keys % _CACHE_SLOTS],
            ) = (new_keys, values)
            results[is_miss] = values[inverse]
        return results

    return wrapper
