"""Tests for the blocked Jaccard similarity join, checked against an all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from mutuals.llm import meetings
from mutuals.llm.block_product import count_overlaps
from mutuals.llm.bloom import apply_bloom_filter
from mutuals.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    changed,
    frame_with_conflicting_columns,
    prose,
)
from tests.support.frames import frame, rows_of


def corpus():
    """Build near-duplicate clusters, a chain, templates, boilerplate and a pair at exactly 0.8."""
    rng = Random(0)
    words = [f"w{i}" for i in range(12)]

    def perturb(text):
        positions = rng.sample(range(40), rng.randint(0, 3))
        return changed(text, *positions, to=rng.choice("xy"))

    texts = [perturb(prose(seed, 40)) for seed in range(4) for _ in range(25)]
    texts += [
        " ".join(prose(9, 120).split()[start : start + 40]) for start in range(0, 60, 3)
    ]
    texts += [changed(prose(10, 40), 20, to=f"id{i}") for i in range(6)]
    texts += [changed(prose(11, 30), 15, to=f"id{i}") for i in range(6)]
    texts += [
        f"{prose(12, 36)} " + " ".join(f"n{i}{k}" for k in range(6)) for i in range(5)
    ]
    texts += [
        prose(12, 36),
        *(f"{prose(13, 60)} {prose(seed, 24)}" for seed in range(20, 40)),
    ]
    texts += [
        " ".join(words),
        " ".join(words[:10]),
        " ".join(words[:8]),
        "",
        "one",
        "one",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def shingles(text, n):
    words = text.lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_links(docs, n, threshold):
    sets = {doc_id: shingles(text, n) for doc_id, text in docs}
    pairs = combinations(sets, 2)
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    )
    return [
        link
        for link in overlaps
        if link[2] and link[2] >= Fraction(str(threshold)) * link[3]
    ]


def brute_force_classes(docs, n, threshold):
    """Return each document's ID, shingle count, component ID, degree and representative flag."""
    links = [link[:2] for link in brute_force_links(docs, n, threshold)]
    component = {doc_id: doc_id for doc_id, _ in docs}
    degree = Counter(sum(links, ()))
    while unmerged := [(a, b) for a, b in links if component[a] != component[b]]:
        for a, b in unmerged:
            component[a] = component[b] = min(component[a], component[b])
    return [
        (
            doc_id,
            len(shingles(text, n)),
            component[doc_id],
            degree[doc_id],
            component[doc_id] == doc_id,
        )
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("threshold, block_rows", [(0.8, 7), (0.45, 1024)])
def test_classes_and_link_counts_match_brute_force(
    spark, tiny_slices, threshold, block_rows
):
    docs = corpus()
    actual = similarity_classes(
        frame_with_conflicting_columns(spark, TEXT_SCHEMA, docs),
        Similarity(3, threshold, block_rows),
    )
    assert rows_of(actual.drop("text_key")) == brute_force_classes(docs, 3, threshold)


def test_skipping_already_connected_pairs_preserves_classes(spark, tiny_slices):
    docs = corpus()
    small_block_config = Similarity(3, 0.8, block_rows=2)
    actual = similarity_classes(
        frame(spark, TEXT_SCHEMA, docs), small_block_config, count_links=False
    )
    expected = [
        (*fields, is_representative)
        for *fields, _, is_representative in brute_force_classes(docs, 3, 0.8)
    ]
    assert rows_of(actual.drop("text_key")) == expected


def test_anchor_connected_cluster_needs_linear_number_of_comparisons(spark):
    n_rows, n_blocks = 2_000, 200
    postings = spark.range(n_rows).selectExpr(
        "explode(array(7L, 8L, 9L)) AS shingle",
        "id AS row",
        f"id % {n_blocks} AS block",
        "100L AS n_shingles",
        "120L AS largest",
        "IF(id = 55, id, 0) AS label",
    )
    assert (
        meetings.plan_all_comparisons(postings).distinct().count() == n_rows * n_blocks
    )
    assert (
        n_rows
        <= meetings.plan_anchor_comparisons(postings).distinct().count()
        < 2 * n_rows
    )
    assert (
        meetings.plan_cross_label_comparisons(postings).distinct().count()
        == n_rows - 1 + n_blocks
    )


def test_pairs_of_distinct_texts_match_brute_force(spark):
    docs = corpus()
    unique_docs = sorted(
        {text: (doc_id, text) for doc_id, text in reversed(docs)}.values()
    )
    expected = brute_force_links(unique_docs, 3, 0.8)
    assert (8, 10) in {link[2:] for link in expected}
    assert (
        rows_of(similar_pairs(frame(spark, TEXT_SCHEMA, docs), Similarity(3, 0.8, 16)))
        == expected
    )


def test_sparse_and_dense_overlaps_sum_to_intersection_sizes():
    rng = Random(0)
    sets = [{*rng.sample(range(6), 4), *rng.sample(range(300), 9)} for _ in range(150)]
    left, right = sets[:40] + [set()], sets[40:]
    counts = count_overlaps(
        *(pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right))
    )
    assert counts.tolist() == [[len(a & b) for b in right] for a in left]


@pytest.mark.parametrize("key_count, most", [(1_000, 1_300), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, key_count, most
):
    filtered = apply_bloom_filter(
        spark.range(20_000), spark.range(1_000), "id", key_count
    )
    ids = [row.id for row in filtered.collect()]
    assert set(ids) >= set(range(1_000)) and len(set(ids)) == len(ids) <= most


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    expected = [
        (None, prose(3)),
        (1, prose(1)),
        (5, prose(2)),
        (6, None),
        (7, None),
        (8, ""),
    ]
    duplicates = [
        (2, prose(1)),
        (3, changed(prose(1), 60)),
        (None, prose(1)),
        (5, prose(2)),
    ]
    docs = frame_with_conflicting_columns(spark, TEXT_SCHEMA, duplicates + expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated.select("doc_id", "text")) == expected


@pytest.mark.parametrize("words, threshold", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_settings(words, threshold):
    with pytest.raises(ValueError):
        Similarity(words, threshold)
