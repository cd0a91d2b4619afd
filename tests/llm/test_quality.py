"""Tests for the pairwise ranker's accuracy on held-out labels and its quantile threshold."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from mutuals.llm import quality, queries
from mutuals.llm.text_features import FEATURE_COUNT
from tests.llm.support import (
    TEXT_SCHEMA,
    edge_case_tables,
    frame_with_conflicting_columns,
    junk,
    prose,
    write_corpus,
    checks_corpus_query,
)
from tests.support.frames import frame

DOCS = [(seed, prose(seed)) for seed in range(12)] + [
    (seed, junk(seed)) for seed in range(12, 24)
]


@pytest.fixture(scope="module")
def ranker(spark):
    pairs = [(seed, seed + 12) for seed in range(12)] + [(0, 12), (None, 13), (1, 999)]
    preferences = frame(spark, "winner_id BIGINT, loser_id BIGINT", pairs)
    return quality.fit_to_preferences(
        frame_with_conflicting_columns(spark, TEXT_SCHEMA, DOCS), preferences
    )


@checks_corpus_query(queries.quality_scores, "medium", "awkward")
def test_scores_all_rows_and_predicts_held_out_labels(outcome, given):
    rows = outcome.to_pylist()
    assert len(rows) == len(given("documents"))
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        fold = zlib.crc32(str(row["doc_id"]).encode()) % 3
        assert row["held_out"] == (row["doc_id"] is not None and fold == 1)
    labels = {doc_id: label for doc_id, label, _ in given("labels")}
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dirs, tmp_path):
    tables = edge_case_tables()
    tables["labels"] = [
        (
            doc_id,
            0 if doc_id and zlib.crc32(str(doc_id).encode()) % 3 == 1 else label,
            toxic,
        )
        for doc_id, label, toxic in tables["labels"]
    ]
    retrained = queries.fit_quality_ranker(spark, write_corpus(tmp_path, tables))
    original = queries.fit_quality_ranker(spark, corpus_dirs["awkward"])
    assert retrained.weights == pytest.approx(original.weights)


def test_ranks_unseen_texts_and_does_not_truncate_long_texts(ranker):
    high_quality, low_quality = (
        pa.array([generate(seed) for seed in range(50, 80)])
        for generate in (prose, junk)
    )
    assert ranker.strengths(high_quality).min() > ranker.strengths(low_quality).max()
    long_text = prose(1, words=100_000)
    clean_strength, noisy_strength = ranker.strengths(
        pa.array([long_text, long_text + junk(1) * 500])
    )
    assert clean_strength > noisy_strength


@pytest.mark.parametrize(
    "share, rejected", [(0, 0), (0.1, 1), (0.25, 1), (0.45, 5), (1, 10)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, rejected):
    strengths = [-3.0, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    df = frame(spark, "strength DOUBLE", [(strength,) for strength in strengths])
    threshold = quality.strength_threshold(
        df, quality.Ranker(np.zeros(FEATURE_COUNT)), share
    )
    assert sum(strength < threshold for strength in strengths) == rejected


def test_filter_preserves_columns_and_matches_predictions(spark, ranker):
    docs = frame_with_conflicting_columns(spark, TEXT_SCHEMA, DOCS)
    filtered = quality.filter_by_quality(docs, ranker, reject_share=0.5)
    scored = quality.score_quality(docs, ranker, reject_share=0.5).where(
        "predicted = 1"
    )
    assert filtered.columns == docs.columns and set(filtered.first()[2:]) == {"extra"}
    for df in (filtered, scored):
        assert sorted(row.doc_id for row in df.collect()) == list(range(12))


def test_single_class_labels_reject_no_rows(spark):
    docs = frame(spark, TEXT_SCHEMA, [*DOCS, (None, None)])
    ranker = quality.fit_to_labels(
        docs, frame(spark, "doc_id BIGINT, quality INT", [(12, 0)])
    )
    assert quality.filter_by_quality(docs, ranker).count() == len(DOCS) + 1
