"""Tests that every pipeline stage is applied and that clean documents are retained."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from mutuals.llm.pieces import read_model
from mutuals.llm.secret_scan import REDACTED
from mutuals.sources.scratch import materialize
from tests.llm.support import (
    QUOTED_TEXT,
    SECRET,
    changed,
    frame_with_conflicting_columns,
    junk,
    prose,
    checks_corpus_query,
)


@checks_corpus_query(corpus_pipeline.run, "awkward")
def test_pipeline_end_to_end_on_edge_case_corpus(outcome):
    rows = {row["doc_id"]: row for row in outcome.to_pylist()}
    assert len(rows) == len(outcome) and all(outcome["round_trip"].to_pylist())
    short_doc_ids = set(range(600, 609))
    assert rows.keys() - short_doc_ids == set(range(60)) - {5} | {
        -7,
        502,
        503,
        701,
        702,
        None,
    }
    text = SentencePieceProcessor(model_proto=read_model()).decode(
        rows[502]["token_ids"]
    )
    assert text == f'{prose(504)} token = "{REDACTED}" {prose(505)}'
    assert rows[502]["n_chars"] == len(text)


def test_each_stage_runs_in_isolation_and_drops_extra_columns(spark, corpus_dirs):
    texts = [
        prose(800),
        changed(prose(800), 5),
        junk(801),
        f"{prose(802)} {QUOTED_TEXT}",
    ]
    texts += [f"{prose(803)} api_key={SECRET}", None, ""]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs = materialize(
        frame_with_conflicting_columns(spark, "documents", rows), "documents"
    )
    *filtered, encoded = (
        stage(spark, docs, corpus_dirs["awkward"]).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    high_quality, deduplicated, decontaminated, redacted = (
        {tuple(row) for row in output} for output in filtered
    )
    assert set(rows[:5]) - high_quality == {rows[2]}
    assert (set(rows) ^ deduplicated, set(rows) ^ decontaminated) == (
        {rows[1]},
        {rows[3]},
    )
    redacted_text = texts[4].replace(SECRET, REDACTED)
    assert set(rows) ^ redacted == {
        rows[4],
        (4, redacted_text, None, None, len(redacted_text)),
    }
    assert sorted(row.doc_id for row in encoded if row.round_trip) == list(range(7))
