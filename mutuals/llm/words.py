"""Vectorized tokenization and word n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mutuals.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


SPLIT_ON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_ON_ASCII_SYMBOLS = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize with ``SPLIT_ON_WHITESPACE`` or ``SPLIT_ON_ASCII_SYMBOLS``.

        Null texts produce no words.
        """
        raw, text_offsets = to_byte_buffer(texts, prefix=b" ")
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def terms(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        words = to_binary_array(
            self.data[self.data != _SPACE], lengths_to_offsets(self.lengths)
        )
        return words.view(pa.string()).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return _mix_hash(chunks + remaining.astype(np.uint64) * _GOLDEN)

        hashes = hash_chunks(self.starts, self.lengths)
        long_idx = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + byte_offsets,
                self.lengths[word_idx] - byte_offsets,
            ),
        )
        return hashes


def shingle_counts(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct n-gram hashes, their counts, and per-text offsets.

    A non-empty text with fewer than ``n`` words produces a single shingle of all its words.
    """
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(n - word_counts, 0), 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    ngram_hashes = padded
    for shift in range(1, n):
        ngram_hashes = _mix_hash(ngram_hashes[:-1]) + padded[shift:]
    sizes = np.maximum(word_counts + padding - n + 1, 0)
    shingles = ngram_hashes[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], sizes)
    ]
    bounds = lengths_to_offsets(sizes)

    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )
