"""Tests that shards are balanced, slots are contiguous, and linked documents are co-located."""

import zlib
from collections import Counter, defaultdict
from random import Random

from mutuals.llm import queries
from mutuals.llm.sharding import shard_documents
from tests.llm.support import (
    TEXT_SCHEMA,
    frame_with_conflicting_columns,
    checks_corpus_query,
)
from tests.support.frames import frame, rows_of


def shard_totals(rows):
    totals = Counter()
    for row in rows:
        totals[row["shard"]] += row["size"]
    return totals


@checks_corpus_query(queries.balanced_shards, "medium", "awkward")
def test_rows_have_expected_size_checksum_and_contiguous_slots(outcome, given):
    rows = outcome.to_pylist()
    slots = defaultdict(list)
    contents = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in given("documents")
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == Counter(
        (doc_id, len(content) + 8, zlib.crc32(content)) for doc_id, content in contents
    )
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert set(slots) <= set(range(24))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}


@checks_corpus_query(queries.balanced_shards, "medium")
def test_shard_sizes_are_within_one_percent_and_duplicates_are_colocated(outcome):
    rows = outcome.to_pylist()
    sizes = shard_totals(rows).values()
    assert len(sizes) == 24 and max(sizes) <= 1.01 * min(sizes)
    checksums = {row["text_crc32"] for row in rows}
    assert (
        len({(row["text_crc32"], row["shard"]) for row in rows})
        == len(checksums)
        < len(rows)
    )


def test_large_duplicate_group_spans_few_shards_without_exceeding_capacity(
    spark, tiny_slices
):
    texts = [
        (doc_id, f"{doc_id:4}" if doc_id % 3 else "same") for doc_id in range(1200)
    ]
    rows = shard_documents(
        frame_with_conflicting_columns(spark, TEXT_SCHEMA, texts), 8
    ).collect()
    assert max(shard_totals(rows).values()) <= 1.01 * 12 * 1200 / 8
    duplicates_per_shard = Counter(row.shard for row in rows if row.doc_id % 3 == 0)
    assert sum(count for _, count in duplicates_per_shard.most_common(4)) >= 0.9 * 400


def test_small_groups_are_not_split_when_another_group_exceeds_shard_capacity(spark):
    texts = ["same"] * 1_200 + [f"{i // 3:4}" for i in range(1_200)]
    texts += [f"{i:4}" for i in range(1_200, 2_400)]
    rows = shard_documents(
        frame(spark, TEXT_SCHEMA, list(enumerate(texts))), 8
    ).collect()
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert (
        len(rows) == len(texts)
        and max(shard_totals(rows).values()) <= 1.01 * 12 * len(texts) / 8
    )
    assert (
        sum(
            len(shards) > 1 for text, shards in shards_by_text.items() if text != "same"
        )
        == 0
    )


def test_label_propagation_keeps_edge_cut_low_when_all_documents_have_links(spark):
    rng = Random(1)
    links = [
        (src, src // 20 * 20 + rng.randrange(20))
        for src in range(800)
        for _ in range(5)
    ]
    dirty_links = [(None, 1), (1, 9999), links[0]]
    docs_df = frame(
        spark, TEXT_SCHEMA, [(doc_id, f"{doc_id:4}") for doc_id in range(800)]
    )
    links_df = frame(spark, "doc_id BIGINT, linked_id BIGINT", links + dirty_links)
    rows = shard_documents(docs_df, 4, links_df, slack=0.05).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert max(shard_totals(rows).values()) <= 1.05 * 12 * 800 / 4
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.15 * len(links)


def test_shard_assignment_is_independent_of_input_order_and_partitioning(spark):
    texts = [(doc_id, f"text {doc_id % 150}") for doc_id in range(200)]
    texts += [
        (None, "a"),
        (None, "b"),
        (None, None),
        (7, None),
        (7, ""),
        texts[0],
        texts[0],
    ]
    baseline, reordered = (
        rows_of(shard_documents(docs_df, 5))
        for docs_df in (
            frame(spark, TEXT_SCHEMA, texts),
            frame(spark, TEXT_SCHEMA, texts[::-1]).repartition(3),
        )
    )
    assert baseline == reordered and len(baseline) == len(texts)
