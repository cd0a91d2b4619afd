"""Tests that a small batch reads and rewrites only a small part of a large store."""

import re
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameReader

from mutuals import CalculationStore
from mutuals.jobs.link_store import LinkStore
from mutuals.jobs.suggestion_store import SuggestionStore
from mutuals.sources.stored import COMPACTION_SETTING, StoredTable
from mutuals.sources.uploads import store_upload_lines
from tests.support.frames import at, frame, rows_of, settings

MANY_BUCKETS_CONF = {"spark.sql.shuffle.partitions": 32}


@contextmanager
def buckets_read(folder):
    """Yield a mapping of table name to the buckets read inside the block.

    Only tables under ``folder`` are tracked, because other tests' background queries read tables
    with the same names concurrently.
    """
    buckets_by_table = {}
    original_load = DataFrameReader.load
    bucket_pattern = (
        rf"{re.escape(str(folder))}(?:/[\w-]+)*/([\w-]+)/\d+-\w+/bucket=(\d+)"
    )

    def record_and_load(reader, paths, *args, **options):
        for table, bucket in re.findall(bucket_pattern, str(paths)):
            buckets_by_table.setdefault(table, set()).add(bucket)
        return original_load(reader, paths, *args, **options)

    with mock.patch.object(DataFrameReader, "load", record_and_load):
        yield buckets_by_table


def test_single_event_reads_few_link_and_suggestion_buckets(spark, tmp_path):
    chain_df = spark.range(2_000).selectExpr("id AS user_id", "id + 1 AS friend_id")
    with settings(spark, MANY_BUCKETS_CONF):
        link_store = (
            LinkStore(spark, str(tmp_path)).initialize(chain_df).index_followers()
        )
        suggestion_store = SuggestionStore(spark, str(tmp_path), 3).initialize(chain_df)
    event_df = frame(spark, "friend_events", [(1, 10, 500, "add", at(), at())])
    with buckets_read(tmp_path) as buckets_by_table:
        link_store.merge_events(event_df, "load")
        suggestion_store.refresh(link_store, event_df, "load")
    assert buckets_by_table.keys() == {"links", "followers", "suggestions"}
    assert max(map(len, buckets_by_table.values())) <= 4
    changed_df = suggestion_store.suggestions.read().where(
        "candidate_id <> user_id + 2"
    )
    assert rows_of(changed_df) == [(9, 500, 1, 2), (10, 501, 1, 2)]


def test_single_request_reads_one_upload_bucket(spark, tmp_path):
    lines = [(f"c{n}", "base", k, f"{k} {k + 1}") for n in range(200) for k in (1, 2)]
    with settings(spark, MANY_BUCKETS_CONF):
        uploads = store_upload_lines(
            frame(spark, "upload_lines", lines), str(tmp_path / "uploads")
        )
    store = CalculationStore(spark, str(tmp_path / "store"))
    with buckets_read(tmp_path) as buckets_by_table:
        store.serve(
            frame(spark, "calc_requests", [("c7", at(), "f", None, False, 1)]), uploads
        )
    assert len(buckets_by_table["uploads"]) == 1
    assert rows_of(store.result_lines()) == [("c7", "1 3")]


def test_compaction_merges_recent_writes_without_rewriting_base_data(spark, tmp_path):
    schema = "id BIGINT, value BIGINT"
    table = StoredTable(spark, str(tmp_path), schema, key=["id"], bucket_by="id")
    table.replace(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    (base_folder,) = table.live_folders()
    with settings(spark, {COMPACTION_SETTING: 2}):
        for step in range(3):
            delete_keys_df = frame(spark, "id BIGINT", [(10 + step,)])
            table.upsert(
                frame(spark, schema, [(0, step), (1 + step, 7)]),
                f"s{step}",
                delete_keys_df,
            )
        table.upsert(frame(spark, schema, [(0, 99)]), "s0")
    assert table.live_folders() == [base_folder, f"{tmp_path}/000006-since2"]
    assert table.read().count() == 49_997
    lookup_keys_df = frame(spark, "id INT", [(0,), (1,), (3,), (10,)])
    assert rows_of(table.read_for(lookup_keys_df).join(lookup_keys_df, "id")) == [
        (0, 2),
        (1, 7),
        (3, 7),
    ]
