"""Tests for stored tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from mutuals.sources import scratch
from mutuals.sources.stored import COMPACTION_SETTING, StoredTable
from tests.support.frames import frame, rows_of, settings

SCHEMA = "id BIGINT, value STRING"


@pytest.fixture
def keyed(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "keyed"), SCHEMA, key=["id"])


@pytest.fixture
def log(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "log"), SCHEMA)


def test_unwritten_table_is_empty(keyed):
    assert not keyed.exists() and rows_of(keyed.read()) == []


@pytest.mark.parametrize("max_folders", [1, 16])
def test_upsert_replaces_all_rows_with_matching_keys(spark, keyed, max_folders):
    with settings(spark, {COMPACTION_SETTING: max_folders}):
        keyed.replace(
            frame(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")])
        )
        keys_to_clear = frame(spark, "id BIGINT", [(1,), (2,), (3,)])
        keyed.upsert(frame(spark, SCHEMA, [(1, "f")]), clear=keys_to_clear)
        keyed.upsert(frame(spark, SCHEMA, [(2, "g"), (2, "h")]))
    assert rows_of(keyed.read()) == [(1, "f"), (2, "g"), (2, "h"), (4, "e")]
    assert len(keyed.live_folders()) == min(max_folders, 3)
    written_dirs = sorted(map(str, Path(keyed.path).iterdir()))
    assert keyed.superseded_folders() + keyed.live_folders() == written_dirs


def test_labelled_append_is_idempotent_after_compaction(spark, log):
    with settings(spark, {COMPACTION_SETTING: 1}):
        for label in ("first", "second", "first"):
            log.append(frame(spark, SCHEMA, [(1, label)]), label)
            log.compact_if_due()
    assert rows_of(log.read()) == [(1, "first"), (1, "second")]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, log):
    log.replace(frame(spark, SCHEMA, [(1, "old")]))
    with pytest.raises(PySparkException):
        log.replace(spark.range(1).withColumn("value", raise_error("stopped")), "retry")
    snapshot_df = log.read()
    log.replace(frame(spark, SCHEMA, [(1, "new")]), "retry")
    assert (rows_of(snapshot_df), rows_of(log.read())) == ([(1, "old")], [(1, "new")])


def test_label_with_path_traversal_is_rejected(spark, log):
    with pytest.raises(ValueError):
        log.append(frame(spark, SCHEMA, []), "../elsewhere")


def get_table_directory(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_block_deletes_only_its_own_tables(spark):
    outer_dir = get_table_directory(scratch.materialize(spark.range(3), "outside"))
    with scratch.scratch_block(spark):
        inner_dir = get_table_directory(scratch.materialize(spark.range(3), "inside"))
    assert outer_dir.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert outer_dir.exists() and not inner_dir.exists()


def test_loop_state_retains_only_latest_checkpoint(spark):
    state = scratch.LoopState("loop")
    first_df, _ = state.save(spark.range(3))
    second_df, metrics = state.save(
        first_df.selectExpr("id + 1 AS id"), total=F.sum("id")
    )
    assert metrics == {"total": 6}
    assert (
        get_table_directory(second_df).exists()
        and not get_table_directory(first_df).exists()
    )


def test_cluster_requires_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
