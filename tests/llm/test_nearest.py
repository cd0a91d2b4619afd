"""Tests that the Voronoi top-k join is exact and that its bounds prune distant vectors."""

import numpy as np
import pytest

from mutuals.llm import nearest
from mutuals.llm.nearest import SearchLimits, top_k_join
from tests.llm.support import frame_with_conflicting_columns
from tests.support.frames import frame, rows_of

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
SMALL_TASK_LAYOUT = SearchLimits(queries_per_group=6, vectors_per_task=40)


def brute_force_nearest(queries, data, k, skip_own_id=True):
    neighbors = []
    for query_id, query in queries:
        candidates = (row for row in data if not skip_own_id or row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def test_prunes_clustered_data_without_losing_neighbors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = 1000 * np.eye(12, dtype=int)[np.arange(900) % 12] + rng.integers(
        -40, 40, (900, 12)
    )
    data = list(enumerate(points.tolist()))
    scan_plans = []
    plan_scan = nearest._needs

    def record_scan_plan(queries, summary):
        plan = plan_scan(queries, summary)
        if queries.sparkSession is spark:
            scan_plans.append(plan)
        return plan

    monkeypatch.setattr(nearest, "_needs", record_scan_plan)
    queries, vectors = (
        frame_with_conflicting_columns(spark, VECTOR_SCHEMA, rows)
        for rows in (data[:72], data)
    )
    actual = top_k_join(queries, vectors, 5, layout=SMALL_TASK_LAYOUT)
    assert rows_of(actual) == brute_force_nearest(data[:72], data, 5)
    assert sum(row.vectors for row in scan_plans[0].collect()) < 0.5 * 900 * 72 / 6


def test_handles_ties_hot_vectors_and_negative_scores(spark, tiny_slices):
    rng = np.random.default_rng(1)
    points = rng.integers(0, 3, (200, 3)).tolist() + [[2, 2, 2]] * 100
    data = list(zip(rng.permutation(300).tolist(), points))
    queries = [
        (0, [-1, -2, -1]),
        (1, [0, 0, 0]),
        (2, [1]),
        (3, [1, 1, 1, 7]),
        *data[-9:],
    ]
    dfs = (frame(spark, VECTOR_SCHEMA, rows) for rows in (queries, data))
    actual = top_k_join(*dfs, 30, skip_own_id=False, layout=SMALL_TASK_LAYOUT)
    assert rows_of(actual) == brute_force_nearest(queries, data, 30, skip_own_id=False)


def test_large_k_returns_all_candidates_with_scores_beyond_float_precision(spark):
    data = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    vectors = frame(
        spark, VECTOR_SCHEMA, data + [(None, [1, 1]), (4, None), (5, [1, None])]
    )
    assert rows_of(top_k_join(vectors, vectors, 10)) == brute_force_nearest(
        data, data, 10
    )
    assert top_k_join(vectors, vectors, 0).count() == 0


def test_raises_when_scores_overflow_int64():
    with pytest.raises(OverflowError):
        nearest._scores(np.array([[2**40]]), np.array([[2**40]]))
