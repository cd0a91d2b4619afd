"""Stored tables with atomic commits, which stay consistent if a job fails mid-write.

Plain Parquet and text cannot be updated in place, so each write goes to a new numbered folder and
becomes visible only once Spark has marked it complete::

    000001-full            a full snapshot, which supersedes all earlier commits
    000002-part-batch-0    a delta of appended rows or, in a keyed table, upserted rows
    000019-since2          a compaction of the commits from number 2 on, which supersedes them

A commit may have a label, such as the name of a load. A write whose label is already committed is
skipped, which makes retries idempotent. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from mutuals.operators.skew import shuffle_partitions
from mutuals.sources import folders

COMPACTION_SETTING = "spark.mutuals.foldersBeforeCompaction"
DEFAULT_FOLDERS_BEFORE_COMPACTION = 16

_FOLDER_NAME = re.compile(r"(\d+)-(full|part|since\d+)(?:-([\w.-]+))?")

# A commit's bucket count n is a power of two, up to this limit. Bucket ids run from n to 2n - 1.
_MAX_BUCKETS = 1 << 16
_BUCKET_NAME = re.compile(r"bucket=(\d+)")


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str | None
    folder: str

    @property
    def first_number(self) -> int:
        """The number of the earliest commit that this one covers."""
        if self.kind == "part":
            return self.number
        return 0 if self.kind == "full" else int(self.kind.removeprefix("since"))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` that supports upserts if it has a ``key``, and appends otherwise.

    With ``bucket_by``, snapshots and compacted commits are hash-partitioned on that column so that
    ``read_for`` can prune buckets. In a keyed table, ``bucket_by`` must be a key column.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    file_format: str = "parquet"
    bucket_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._live_writes())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return any(
            self._is_complete(commit)
            for commit in self._writes()
            if commit.label == label
        )

    def live_folders(self) -> list[str]:
        """Return the folders that make up the current snapshot, oldest first."""
        return [commit.folder for commit in self._live_writes()]

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention job to expire."""
        live_commits = self._live_writes()
        older_commits = (
            commit
            for commit in self._writes()
            if live_commits and commit < live_commits[-1]
        )
        return [commit.folder for commit in older_commits if commit not in live_commits]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        return self._content(self._live_writes())

    def read_for(self, values: DataFrame) -> DataFrame:
        """Read only the buckets that contain the given ``bucket_by`` values."""
        commits = self._live_writes()
        bucket_col = self.bucket_by
        if all(commit.kind == "part" for commit in commits):
            return self._content(commits)
        bucket_key = col(bucket_col).cast(
            StructType.fromDDL(self.schema)[bucket_col].dataType
        )
        hashes = values.select(pmod(xxhash64(bucket_key), _MAX_BUCKETS)).distinct()
        return self._content(commits, set(hashes.toArrow()[0].to_pylist()))

    def versions(self) -> DataFrame:
        """Read a keyed table's row versions, including superseded ones, without a shuffle.

        A key's current rows are those with the highest ``_write`` that are not ``_deleted``.
        """
        rows = self._scan(
            self._live_writes(), f"{self.schema}, _write BIGINT, _deleted BOOLEAN"
        )
        return rows.fillna({"_write": 0, "_deleted": False})

    def byte_count(self) -> int:
        """Return the total size in bytes of the files in the current snapshot."""
        return sum(
            folders.byte_count(self.spark, folder) for folder in self.live_folders()
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with the given rows."""
        self._commit("full", label, lambda version: self._conform(rows))

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        self._commit("part", label, lambda version: self._conform(rows))

    def upsert(
        self, rows: DataFrame, label: str | None = None, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, also deleting the existing rows for the keys in ``clear``."""
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append")
        changes = self._conform(rows).withColumn("_deleted", lit(False))
        if clear is not None:
            tombstones = clear.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(
            "part",
            label,
            lambda version: changes.withColumn("_write", lit(version).cast("bigint")),
        )
        self.compact_if_due()

    def accumulate(self, increments: DataFrame, label: str) -> None:
        """Add the non-key columns of ``increments`` to the stored totals for each key."""
        key_cols, increments = list(self.key), self._conform(increments)
        combined = (
            self.read().join(increments, key_cols, "left_semi").unionByName(increments)
        )
        totals = (
            F.sum(name).alias(name) for name in increments.drop(*key_cols).columns
        )
        self.upsert(combined.groupBy(*key_cols).agg(*totals), label)

    def compact_if_due(
        self, retention_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact recent commits into one if the number of live commits exceeds the threshold.

        An older commit is included only if it is at most twice the total size of later ones, so a
        row is rewritten a logarithmic number of times. With ``retention_filter``, the whole table
        is overwritten with the rows that it returns.
        """
        threshold = int(
            self.spark.conf.get(
                COMPACTION_SETTING, str(DEFAULT_FOLDERS_BEFORE_COMPACTION)
            )
        )
        commits = self._live_writes()
        if len(commits) <= threshold:
            return
        sizes = [folders.byte_count(self.spark, commit.folder) for commit in commits]
        eligible_indices = (
            i for i in range(threshold) if sizes[i] <= 2 * sum(sizes[i + 1 :])
        )
        start_index = next(eligible_indices, max(threshold - 1, 0))
        if retention_filter or start_index == 0:
            self.replace(
                retention_filter(self.read()) if retention_filter else self.read()
            )
        else:
            recent_commits = commits[start_index:]
            rows = (
                self._changes(recent_commits)
                if self.key
                else self._scan(recent_commits, self.schema)
            )
            self._commit(
                f"since{recent_commits[0].first_number}", None, lambda version: rows
            )

    def _content(
        self, commits: list[_Commit], hashes: set[int] | None = None
    ) -> DataFrame:
        delta_commits = [commit for commit in commits if commit.kind != "full"]
        if not self.key or not delta_commits:
            return self._scan(commits, self.schema, hashes)
        base = self._scan(
            [commit for commit in commits if commit.kind == "full"], self.schema, hashes
        )
        latest_changes = self._changes(delta_commits, hashes)
        delta_rows = self._scan(delta_commits, self.schema, hashes)
        unchanged = base.join(delta_rows, list(self.key), "left_anti").select(
            base.columns
        )
        return unchanged.union(
            latest_changes.where(~col("_deleted")).select(base.columns)
        )

    def _changes(
        self, commits: list[_Commit], hashes: set[int] | None = None
    ) -> DataFrame:
        """Return the rows and tombstones from each key's latest commit."""
        changes = self._scan(
            commits, f"{self.schema}, _write BIGINT, _deleted BOOLEAN", hashes
        )
        if len(commits) == 1:
            return changes
        latest_version = F.max("_write").over(Window.partitionBy(*self.key))
        return (
            changes.withColumn("_newest", latest_version)
            .where("_write = _newest")
            .drop("_newest")
        )

    def _commit(
        self, kind: str, label: str | None, rows: Callable[[int], DataFrame]
    ) -> None:
        if label is not None and self.has(label):
            return
        version = max((commit.number for commit in self._writes()), default=0) + 1
        name = f"{version:06d}-{kind}" + ("" if label is None else f"-{label}")
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, '.', '_' and '-': {label!r}"
            )
        df = rows(version)
        writer = self._in_buckets(df) if self.bucket_by and kind != "part" else df.write
        writer.option(folders.SUCCESS_MARKER_SETTING, True).save(
            f"{self.path}/{name}", self.file_format
        )

    def _in_buckets(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer with about one bucket per shuffle partition; skewed buckets span tasks."""
        num_buckets = min(
            1 << (shuffle_partitions(self.spark) - 1).bit_length(), _MAX_BUCKETS
        )
        bucketed = rows.withColumn(
            "bucket", num_buckets + pmod(xxhash64(self.bucket_by), num_buckets)
        )
        return bucketed.hint("rebalance", "bucket").write.partitionBy("bucket")

    def _conform(self, rows: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return rows.selectExpr(
            *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in fields)
        )

    def _scan(
        self, commits: list[_Commit], schema: str, hashes: set[int] | None = None
    ) -> DataFrame:
        paths = [path for commit in commits for path in self._paths(commit, hashes)]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.load(paths, self.file_format, schema)

    def _paths(self, commit: _Commit, hashes: set[int] | None) -> list[str]:
        """Return a commit's folder or, if it is bucketed, the bucket folders matching the hashes."""
        names = (
            folders.list_child_names(self.spark, commit.folder)
            if self.bucket_by
            else []
        )
        buckets = {
            int(match[1]) for match in map(_BUCKET_NAME.fullmatch, names) if match
        }
        if not buckets:
            return [commit.folder]
        if hashes is not None:
            num_buckets = 1 << min(buckets).bit_length() - 1
            buckets &= {num_buckets + key_hash % num_buckets for key_hash in hashes}
        return [f"{commit.folder}/bucket={bucket}" for bucket in sorted(buckets)]

    def _writes(self) -> list[_Commit]:
        matches = map(
            _FOLDER_NAME.fullmatch, folders.list_child_names(self.spark, self.path)
        )
        return sorted(
            _Commit(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        )

    def _live_writes(self) -> list[_Commit]:
        live_commits = []
        for commit in reversed(self._writes()):
            if (
                not live_commits or commit.number < live_commits[0].first_number
            ) and self._is_complete(commit):
                live_commits.insert(0, commit)
        return live_commits

    def _is_complete(self, commit: _Commit) -> bool:
        return folders.exists(self.spark, f"{commit.folder}/_SUCCESS")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored table at ``path`` with the rows and read them back."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    table = StoredTable(rows.sparkSession, path, schema)
    table.replace(rows)
    return table.read()
