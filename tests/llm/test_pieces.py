"""Tests that BPE and unigram tokenization match SentencePiece and that decoding is lossless."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from mutuals.llm import pieces, queries
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    frame_with_conflicting_columns,
    prose,
    checks_corpus_query,
)
from tests.support.frames import frame

SAMPLES = [
    "Hello, world!",
    "  two  spaces ",
    "naïve 😀 字\n\ttab",
    "<s> <0x41>",
    prose(1),
]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


@pytest.fixture(scope="module")
def codec(model):
    return pieces.PieceCodec(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@given(texts=st.lists(st.none() | st.text() | st.text(" ▁ab\n"), max_size=5))
@settings(deadline=None)
def test_arbitrary_text_round_trips(codec, texts):
    assert codec.decode(codec.encode(pa.array(texts, pa.string()))).to_pylist() == texts


@given(
    texts=st.lists(st.text("the rinsaoé.\n") | st.text(" -=") | st.text(), max_size=5)
)
@settings(deadline=None, max_examples=300)
def test_bpe_token_ids_match_sentencepiece(codec, library, texts):
    texts = [text.replace("▁", "") for text in texts] + SAMPLES + [" " * 50, "." * 77]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def as_unigram(model, lossless=True):
    """Build a unigram codec and processor with synthetic scores and an extra cross-word piece."""
    unigram = ModelProto.FromString(model)
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram.trainer_spec.byte_fallback = lossless
    unigram.normalizer_spec.remove_extra_whitespaces = not lossless
    for piece_id, piece in enumerate(unigram.pieces):
        piece.score = -math.log(piece_id + 2)
        if piece.type == piece.BYTE and not lossless:
            piece.type = piece.CONTROL
    unigram.pieces.add(piece="o,▁wor", score=-0.5)
    serialized = unigram.SerializeToString()
    return pieces.PieceCodec(serialized), SentencePieceProcessor(model_proto=serialized)


@pytest.mark.parametrize("lossless", [True, False])
def test_unigram_token_ids_match_sentencepiece(model, lossless):
    codec, processor = as_unigram(model, lossless)
    assert codec.encode(pa.array(SAMPLES)).to_pylist() == processor.encode(SAMPLES)


def test_unigram_segmentation_is_optimal(model):
    codec, processor = as_unigram(model)
    for text in (prose(seed, words=8) for seed in range(50)):
        normalized, best_scores = processor.normalize(text), [0.0]
        for end in range(1, len(normalized) + 1):
            ids = [processor.piece_to_id(normalized[start:end]) for start in range(end)]
            scores = [
                -math.inf if processor.is_unknown(n) else processor.get_score(n)
                for n in ids
            ]
            best_scores.append(max(map(sum, zip(best_scores, scores))))
        (ids,) = codec.encode(pa.array([text])).to_pylist()
        assert sum(processor.get_score(ids)) == pytest.approx(best_scores[-1])


@checks_corpus_query(queries.piece_ids, "small", "awkward")
def test_document_token_ids_match_sentencepiece_and_round_trip(outcome, given, library):
    rows = outcome.to_pylist()
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"] or [])
        for row in rows
    )
    expected = library.encode([text or "" for _, text, *_ in given("documents")])
    assert sorted(row["token_ids"] or [] for row in rows) == sorted(expected)


def test_round_trip_preserves_edge_case_rows_and_extra_columns(spark, model):
    long_text = "x" * 30_000 + " end" * 300_000
    texts = [(None, None), (1, ""), (2, "again"), (2, "again"), (3, long_text)]
    encoded = pieces.encode(
        frame_with_conflicting_columns(spark, TEXT_SCHEMA, texts), model
    )
    assert set(encoded.columns) == {"doc_id", "token_ids", *CONFLICTING_COLUMNS}
    rows = pieces.decode(encoded, model).collect()
    assert [(row.doc_id, row.text) for row in rows] == texts
    assert [row.n_tokens for row in rows[:4]] == [0, 0, 1, 1]


def test_decodes_control_tokens_invalid_ids_and_invalid_bytes(spark, model, library):
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        ([library.bos_id(), library.eos_id()],),
        ([None, -5, 2**40],),
        ([invalid_byte_id],),
    ]
    decoded = pieces.decode(frame(spark, "token_ids ARRAY<BIGINT>", rows), model)
    assert [row.text for row in decoded.collect()] == ["", "⁇  ⁇  ⁇ ", "�"]


def test_reads_model_through_spark(spark, model, tmp_path):
    (tmp_path / "pieces.model").write_bytes(model)
    assert pieces.read_model((tmp_path / "pieces.model").as_uri(), spark) == model
