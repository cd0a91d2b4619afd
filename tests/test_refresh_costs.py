"""Tests that diffing stored and new suggestions requires a single shuffle."""

from mutuals.jobs.suggestion_store import SuggestionStore, _diff_suggestions
from tests.support.frames import frame, rows_of
from tests.support.spies import plan


def test_stored_versions_are_merged_and_diffed_in_one_shuffle(spark, tmp_path):
    table = SuggestionStore(spark, str(tmp_path), 3).suggestions

    def make_df(*rows):
        return frame(spark, table.schema, rows)

    table.replace(
        make_df((1, 2, 5, 1), (1, 3, 4, 2), (1, 4, 3, 3), (2, 1, 1, 1), (3, 1, 1, 1))
    )
    table.upsert(make_df((1, 4, 3, 2)), clear=make_df((1, 3, 4, 2), (3, 1, 1, 1)))
    new_suggestions = make_df((1, 2, 6, 1), (1, 4, 3, 2), (1, 3, 1, 3))
    changes = _diff_suggestions(table.versions(), new_suggestions, 3)
    assert plan(changes, None).count("Exchange") == 1
    assert rows_of(changes) == [
        (1, 2, 1, 5, 1, 6, "changed"),
        (1, 3, None, None, 3, 1, "entered"),
        (2, 1, 1, 1, None, None, "left"),
    ]
