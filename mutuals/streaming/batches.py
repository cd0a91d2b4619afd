"""Shared streaming utilities: file sources, watermarking and restartable micro-batches."""

from collections.abc import Callable, Mapping
from datetime import timedelta
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from mutuals.functions.instants import to_interval_string
from mutuals.sources.dataset import SCHEMAS
from mutuals.sources.scratch import new_scratch_path, scratch_block
from mutuals.sources.text import LINE_SCHEMA

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Tolerance for feed files that arrive out of ``received_at`` order.
DELIVERY_SLACK = timedelta(hours=1)


def read_feed_stream(
    spark: SparkSession, folder: str, feed: str, **options: Any
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, with the declared schema of ``feed``."""
    return spark.readStream.schema(SCHEMAS[feed]).options(**options).parquet(folder)


def read_line_stream(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Stream the headerless text files that arrive in a folder, as ``line_text``."""
    return spark.readStream.schema(LINE_SCHEMA).options(**options).text(folder)


def with_event_watermark(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Watermark ``event_time`` without dropping any event received within ``lateness``.

    A single far-future timestamp would advance a plain watermark past all valid events. Spark uses
    the minimum watermark in a query, so a second branch that emits no rows caps the watermark based
    on arrival time.
    """
    delay = to_interval_string(lateness + DELIVERY_SLACK)
    by_arrival_time = events.withColumn("event_time", col("received_at"))
    watermark_guard = by_arrival_time.withWatermark("event_time", delay).where(
        "event_time IS NULL"
    )
    return events.withWatermark("event_time", delay).union(watermark_guard)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Use with ``start_stateful``.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. Aggregating avoids
    this skew because partial aggregation combines duplicates before the shuffle.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each non-empty micro-batch and a label that is stable across retries.

    Handlers pass the label to the tables they write for exactly-once semantics. Each batch is
    staged first, so repeated reads do not rerun its source or stateful operators.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_block(spark):
            staging_path = new_scratch_path(spark, "batch")
            batch.write.parquet(staging_path)
            staged = spark.read.schema(batch.schema).parquet(staging_path)
            if not staged.isEmpty():
                handler(staged, f"batch-{batch_id}")

    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def start_stateful(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    trigger: Trigger,
    state_partitions: int | None,
) -> StreamingQuery:
    """Like ``start_batches``, but for a stateful aggregation in update mode.

    Every batch commits every state partition, and the partition count is fixed on the first run, so
    it can be set independently of the session's shuffle partitions. No-data micro-batches are
    disabled because they only evict state, which the next batch with data does anyway. A query
    copies the session config at startup, so the overrides can be reverted immediately.
    """
    conf = stream.sparkSession.conf
    overrides = {"spark.sql.streaming.noDataMicroBatches.enabled": False}
    if state_partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = state_partitions
    original_values = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return start_batches(stream, handler, checkpoint_path, trigger, "update")
    finally:
        for name, value in original_values.items():
            conf.set(name, value)
