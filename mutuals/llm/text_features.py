"""Language-independent text quality features: character classes, word lengths and repetition."""

import string

import numpy as np
import pyarrow as pa

from mutuals.llm.batches import to_byte_buffer
from mutuals.llm.words import SPLIT_ON_WHITESPACE, Words, shingle_counts

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    _PROSE_PUNCTUATION,
    "!?",
    "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION + "!?"
    ),
)
_BYTE_TO_CLASS = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
        if chr(byte) in chars
    )
    for byte in range(256)
)
_SHORT_WORD, _LONG_WORD, _PHRASE = 3, 20, 3
_WORD_SHARES, _SIZES = 6, 2

FEATURE_COUNT = 2 * (len(_CHARACTER_CLASSES) + _WORD_SHARES) + _SIZES


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURE_COUNT`` features, roughly in [0, 1], over each full text.

    Each ratio is also included as its square root, which lets a linear model give small values more
    weight. An empty text produces all zeros.
    """
    words = Words.split(texts, SPLIT_ON_WHITESPACE)
    ratios = np.column_stack([_character_ratios(texts), _word_ratios(words)])
    mean_length = _segment_sums(words.lengths, words.offsets) / np.maximum(
        words.counts, 1
    )
    size_features = [np.log1p(words.counts) / 10, np.log1p(mean_length) / 3]
    return np.column_stack([ratios, np.sqrt(ratios), *size_features])


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _character_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    positions = np.flatnonzero(byte_classes != 0)
    class_ids = byte_classes[positions]
    bounds = np.searchsorted(positions, offsets)
    counts = [
        _segment_sums(class_ids == i + 1, bounds)
        for i in range(len(_CHARACTER_CLASSES))
    ]
    return np.column_stack(counts) / np.maximum(np.diff(offsets), 1)[:, None]


def _word_ratios(words: Words) -> np.ndarray:
    hashes = words.hashes()
    offsets = words.offsets
    word_counts = np.maximum(words.counts, 1)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[offsets] = False
    _, word_freqs, vocab_offsets = shingle_counts(hashes, offsets, 1)
    _, ngram_freqs, ngram_offsets = shingle_counts(hashes, offsets, _PHRASE)
    counts = {
        "short words": _segment_sums(words.lengths <= _SHORT_WORD, offsets),
        "long words": _segment_sums(words.lengths >= _LONG_WORD, offsets),
        "words said twice in a row": _segment_sums(repeats_previous, offsets),
        "repeated words": _segment_sums(word_freqs - 1, vocab_offsets),
        "other uses of an average word": _segment_sums(
            word_freqs * (word_freqs - 1), vocab_offsets
        )
        / word_counts,
        "repeated phrases": _segment_sums(ngram_freqs - 1, ngram_offsets),
    }
    return np.column_stack(list(counts.values())) / word_counts[:, None]
