"""Tests for indexed phrase and proximity search, checked against a brute-force scan."""

from random import Random

import pytest

from mutuals.llm.decontamination import contamination, drop_contaminated
from mutuals.llm.positional_index import PositionalIndex
from tests.llm.support import (
    QUOTED_TEXT,
    TEXT_SCHEMA,
    frame_with_conflicting_columns,
    prose,
)
from tests.support.frames import frame, rows_of

ITEM_SCHEMA = "item_id BIGINT, text STRING"
PASSAGE_COLUMNS = ["doc_id", "item_id", "exact", "first_word", "last_word", "n_windows"]


def drawn(seed, count, max_words):
    rng = Random(seed)
    lengths = (rng.randint(0, max_words) for _ in range(count))
    return list(
        enumerate(" ".join(rng.choices("aabcde", k=length)) for length in lengths)
    )


def brute_force_passages(docs, items, width, slop):
    """Find matching passages by testing every item window at every document position."""
    passages = []
    for (doc_id, text), (item_id, item) in (
        (doc, item) for doc in docs for item in items
    ):
        doc_words, item_words, spans = text.split(), item.split(), []
        starts = range(max(len(item_words) - width + 1, bool(item_words)))
        for window in {tuple(item_words[i : i + width]) for i in starts}:
            for first in (i for i, word in enumerate(doc_words) if word == window[0]):
                candidates = iter(
                    enumerate(doc_words[first : first + len(window) + slop], first)
                )
                positions = [
                    next((i for i, word in candidates if word == term), None)
                    for term in window
                ]
                if None not in positions:
                    spans.append(
                        (positions[-1] - first < len(window), first, positions[-1])
                    )
        for exact, first, last in sorted(spans):
            previous = passages[-1] if passages else []
            if previous[:3] == [doc_id, item_id, exact] and first <= previous[4]:
                previous[4:] = max(last, previous[4]), previous[5] + 1
            else:
                passages.append([doc_id, item_id, exact, first, last, 1])
    return sorted(map(tuple, passages))


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PositionalIndex.build(
        frame_with_conflicting_columns(spark, TEXT_SCHEMA, drawn(0, 60, 40)),
        path,
        segment_bytes=200,
    )
    return PositionalIndex(spark, path)


def test_index_stores_each_word_occurrence_once(index):
    postings = index.postings().collect()
    assert len({row.segment for row in postings}) > 8
    assert all(row.positions == sorted(set(row.positions)) for row in postings)
    word_count = sum(len(text.split()) for _, text in drawn(0, 60, 40))
    assert sum(len(row.positions) for row in postings) == word_count


@pytest.mark.parametrize(
    "width, slop, block", [(4, 0, 1 << 20), (5, 2, 150), (1, 1, 1 << 20)]
)
def test_search_matches_brute_force(spark, index, width, slop, block):
    items = drawn(1, 15, 9) + [(99, "a b unseen c")]
    actual = index.search(
        frame_with_conflicting_columns(spark, ITEM_SCHEMA, items + items[:3]),
        width,
        slop,
        block,
    )
    assert rows_of(actual.select(PASSAGE_COLUMNS)) == brute_force_passages(
        drawn(0, 60, 40), items, width, slop
    )


def test_empty_benchmark_flags_no_documents(spark, index):
    rows = contamination(index, frame(spark, ITEM_SCHEMA, [])).collect()
    assert [(row.n_hit, row.item_ids, row.contaminated) for row in rows] == [
        (0, [], False)
    ] * 60


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark):
    words = QUOTED_TEXT.split()
    clean = [
        (1, " ".join(words[:9])),
        (2, " ".join(words[9:])),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    contaminated = [
        (1, QUOTED_TEXT),
        (None, QUOTED_TEXT),
        (4, f"{prose(1, words=200_000)} {QUOTED_TEXT}"),
    ]
    docs = frame_with_conflicting_columns(
        spark, TEXT_SCHEMA, clean + contaminated
    ).coalesce(1)
    actual = drop_contaminated(docs, frame(spark, ITEM_SCHEMA, [(1, QUOTED_TEXT)]))
    assert actual.columns == docs.columns
    assert rows_of(actual.select("doc_id", "text")) == rows_of(
        frame(spark, TEXT_SCHEMA, clean)
    )
