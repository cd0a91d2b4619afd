"""Tests that k-core iterations avoid broadcasts, which would collect tables on the driver."""

from mutuals.graph.cores import compute_core_numbers
from tests.support.frames import links_frame, rows_of
from tests.support.spies import plan, tables_written


def test_iterations_do_not_broadcast_core_bounds(spark):
    links = links_frame(spark, {1: [2, 3], 2: [1, 3], 3: [1, 2, 4], 4: [3, 5], 5: [4]})
    with tables_written("core-bounds", plan) as plans:
        rows = rows_of(compute_core_numbers(links))
    assert rows == [(1, 2, 2), (2, 2, 2), (3, 3, 2), (4, 2, 1), (5, 1, 1)]
    assert len(plans) > 2 and not any("Broadcast" in step_plan for step_plan in plans)
