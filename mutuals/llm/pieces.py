"""Encode text as SentencePiece token ids, and decode it again.

Tasks split their texts into words, and ``piece_search`` segments each distinct word once. The ids
match SentencePiece's for both unigram and BPE models; the library itself is used only to load the
model and normalize text.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from mutuals.llm.batches import (
    add_columns,
    to_byte_buffer,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    batch_slices,
    to_binary_array,
)
from mutuals.llm.piece_search import UNKNOWN_ID, PieceSearch

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

# Large batches of texts deduplicate more words, while small batches of words fit in the CPU cache.
_BYTES_PER_STEP, _BYTES_PER_RUN = 4 << 20, 1 << 18


def read_model(path: str | None = None, spark: SparkSession | None = None) -> bytes:
    """Read a model file from local disk or, given a session, from any file system Spark supports.

    The path defaults to ``DEFAULT_MODEL_NAME`` in the ``$TOKENIZER_DIR`` directory.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    if spark:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, verify: bool = False) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, without truncation or a shuffle.

    ``verify`` decodes the ids and adds ``round_trip``, which is true if they reproduce the text. A
    null text gets null ids and an empty one an empty array; both count 0 tokens. Ties between
    segmentations go to the one with the longer last piece. Rows are encoded independently, and
    other columns are preserved unless an added column has the same name.
    """
    codec = PieceCodec(model)

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        ids = codec.encode(texts)
        yield from (ids, get_lengths(ids))
        if verify:
            yield pc.equal(codec.decode(ids), texts).fill_null(True)

    added_schema = "token_ids ARRAY<INT>, n_tokens BIGINT" + (
        ", round_trip BOOLEAN" if verify else ""
    )
    return add_columns(
        docs,
        ["text"],
        encode_batch,
        added_schema,
        keep_inputs=False,
        step=_BYTES_PER_STEP,
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, which is null for a null array.

    Control ids decode to an empty string, null and unknown ids to a double question mark, and
    invalid UTF-8 bytes to the replacement character.
    """
    codec = PieceCodec(model)
    typed = encoded.withColumn("token_ids", col("token_ids").cast("array<bigint>"))
    return add_columns(
        typed,
        ["token_ids"],
        lambda ids: [codec.decode(ids)],
        "text STRING",
        keep_inputs=False,
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays with a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        self._prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        is_special = np.any(
            [check(list(range(len(model)))) for check in special_checks], axis=0
        )
        ids = np.flatnonzero(~is_special).tolist()
        pieces = [piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(ids)]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        self._search = PieceSearch(
            dict(zip(pieces, model.get_score(ids))), _is_bpe(model)
        )
        self._pieces_stay_in_words = not any(
            " " in piece.lstrip(" ") for piece in pieces
        )
        self._ids = np.array([model.unk_id(), *ids], np.int32)
        self._byte_ids = np.array(
            byte_ids if all(model.is_byte(byte_ids)) else [], np.int32
        )
        surfaces = dict(
            zip(self._ids.tolist(), map(str.encode, [_UNKNOWN_TEXT, *pieces]))
        )
        surfaces |= {
            token_id: bytes([byte])
            for byte, token_id in enumerate(self._byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(len(model))]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, text_offsets = to_byte_buffer(
            pa.array(map(self._normalized, texts), pa.string())
        )
        is_start = np.zeros(len(data) + 1, bool)
        if self._pieces_stay_in_words:
            is_space = data == ord(" ")
            is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        words = to_binary_array(data, starts).view(pa.string()).dictionary_encode()

        slices = batch_slices(get_lengths(words.dictionary), _BYTES_PER_RUN)
        segmented = [
            self._segmented(words.dictionary[batch_slice]) for batch_slice in slices
        ]
        ids = (
            pa.chunked_array(segmented, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        offsets = pa.array(
            ids.offsets.to_numpy()[np.searchsorted(starts, text_offsets)]
        )
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        for batch_slice in batch_slices(get_lengths(id_lists), _BYTES_PER_RUN):
            ids = id_lists[batch_slice].flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._ids[UNKNOWN_ID]
            )
            data, offsets = to_byte_buffer(self._surfaces.take(ids))
            raw_texts = to_binary_array(
                data, offsets[lengths_to_offsets(get_lengths(id_lists[batch_slice]))]
            ).to_pylist()
            texts += (
                raw.decode(errors="replace").removeprefix(self._prefix)
                for raw in raw_texts
            )
        return pa.array(texts, pa.string(), mask=np.array(id_lists.is_null()))

    def _segmented(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Unknown characters use byte fallback if available; otherwise consecutive ones share one id.
        """
        characters = np.frombuffer(
            to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        pieces, ends = self._search.segment(characters.astype(np.int64), offsets)
        is_unknown = pieces == UNKNOWN_ID
        word_starts = np.searchsorted(ends, offsets)
        token_counts = np.ones(len(pieces), np.int64)
        unknown_chars = characters[ends[is_unknown]]
        if len(self._byte_ids):
            token_counts[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
            )
        else:
            token_counts[
                np.setdiff1d(
                    np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, word_starts
                )
            ] = 0
        ids = self._ids[pieces].repeat(token_counts)
        if len(self._byte_ids):
            unknown_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[is_unknown.repeat(token_counts)] = self._byte_ids[unknown_bytes]
        return to_list_array(ids, lengths_to_offsets(token_counts)[word_starts])

    def _normalized(self, text: pa.Scalar) -> str:
        """Apply the model's normalization, using spaces in place of its whitespace marker.

        If normalization only escapes spaces, the original is kept to preserve literal markers in it.
        """
        if not (text := text.as_py()):
            return ""
        normalized = self._model.normalize(text).replace(_SPACE_MARK, " ")
        original = self._prefix + text
        return (
            original if original.replace(_SPACE_MARK, " ") == normalized else normalized
        )


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True
    return False
