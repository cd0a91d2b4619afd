"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is read more than once, or that feeds the next iteration of a loop, is written as
Parquet and read back. This truncates the lineage, survives executor loss, and gives the optimizer
accurate size statistics for choosing between broadcast and shuffle joins. A table's upstream
shuffle files are deleted as soon as it is written.

Everything goes into a uniquely named folder that this process creates under
``spark.checkpoint.dir``. Nothing outside that folder is ever removed.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from mutuals.sources.folders import SUCCESS_MARKER_SETTING, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"

_run_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_folder = get_checkpoint_folder(spark)
    if checkpoint_folder not in _run_folders:
        folder = f"{checkpoint_folder}/mutuals-{uuid4().hex}"
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _run_folders[checkpoint_folder] = folder
    return _run_folders[checkpoint_folder]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, deleted when the application or enclosing ``scratch_block`` exits."""
    return f"{_block_folder.get() or _get_run_folder(spark)}/{name}-{uuid4().hex}"


class _ScratchFolder:
    """A new scratch folder that its owner can delete early."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.path = new_scratch_path(spark, name)

    def release(self) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it exits.

    Long-running applications should use one per unit of work and save the results before exiting.
    """
    folder = _ScratchFolder(spark, "block")
    token = _block_folder.set(folder.path)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.release()


@contextmanager
def _with_setting(spark: SparkSession, name: str, value: str | bool) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet with zstd in this block. Spark's default codec compresses sparse ids poorly."""
    return _with_setting(spark, _CODEC_SETTING, "zstd")


def _shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files when a query finishes instead of waiting for garbage collection."""
    return _with_setting(spark, _SHUFFLE_CLEANUP_SETTING, True)


def _write(
    rows: DataFrame, folder: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(key) for key, metric in metrics.items())
        )
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.option(SUCCESS_MARKER_SETTING, False).parquet(folder)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return materialized, observation.get if metrics else {}


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to scratch storage and return a DataFrame that reads them back."""
    return _write(rows, new_scratch_path(rows.sparkSession, name), {})[0]


def materialize_with_metrics(
    rows: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute global aggregates in the same pass."""
    return _write(rows, new_scratch_path(rows.sparkSession, name), metrics)


def materialize_with_count(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count the rows in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, name, row_count=count("*"))
    return materialized, metrics["row_count"]


def materialize_and_clean_up(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    folder = new_scratch_path(spark, name)
    with _shuffle_cleanup(spark), scratch_block(spark):
        return _write(compute(), folder, {})[0]


class GrowingTable:
    """An append-only scratch table that reads the output of all loop iterations in one scan."""

    def __init__(self, name: str):
        self._name, self._folders = name, []

    def add(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Append rows and return them materialized, along with their count."""
        self._folders.append(new_scratch_path(rows.sparkSession, self._name))
        self._latest, metrics = _write(
            rows, self._folders[-1], {"row_count": count("*")}
        )
        return self._latest, metrics["row_count"]

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._latest.sparkSession.read.schema(self._latest.schema).parquet(
            *self._folders
        )


class LoopState:
    """Checkpointed loop state. Each save deletes the previous checkpoint to bound storage use."""

    def __init__(self, name: str):
        self._name = name
        self._folder: _ScratchFolder | None = None

    def save(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next state and return it with the values of the given aggregates."""
        previous_folder, self._folder = self._folder, _ScratchFolder(
            rows.sparkSession, self._name
        )
        result = _write(rows, self._folder.path, metrics)
        if previous_folder:
            previous_folder.release()
        return result
