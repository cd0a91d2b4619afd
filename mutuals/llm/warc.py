"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles.

Archive directory layout::

    bundles/<hash>.warc.zst    complete records in independent frames, followed by a seek table
    index/                     Parquet: each record's bundle, frame, and offset within that frame

Spark serializes and parses the records; Python tasks only pack and extract them. A bundle becomes
part of the archive once the index references it, so output from failed or duplicate task attempts
is never visible. Bundle I/O uses PyArrow file systems, which must be able to access the directory
from every executor.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import pairwise
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, length, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from mutuals.llm import warc_records
from mutuals.llm.batches import to_byte_buffer, get_lengths, batch_slices
from mutuals.llm.seekable import FrameReader, FrameWriter
from mutuals.operators.skew import lookup_join, shuffle_partitions
from mutuals.sources import folders
from mutuals.sources.scratch import materialize

_INDEX_SCHEMA = "record_id STRING, page_id BIGINT, bundle STRING, frame BIGINT, offset BIGINT, length BIGINT"
_RECORD_HEAD = re.compile(
    rb"WARC/1\.1\r\n(?:.+\r\n)*?Content-Length: (\d+)\r\n(?:.+\r\n)*\r\n"
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 64 << 20,
) -> DataFrame:
    """Write a record per row (``page_id``, ``url``, ``html``) to a new archive; return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record, and the others become revisit records that refer to it. Null ids
    sort last, and ties are broken by URL. Duplicate rows are all written, as identical records.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and spaces and line
    breaks in URLs are percent-encoded. A record larger than ``frame_bytes`` gets its own frame.
    Extra columns are ignored, and empty input produces an archive with no bundles.
    """
    spark = pages.sparkSession
    bundle_dir = _bundle_folder(pages.sparkSession, path)
    captures = warc_records.build_captures(pages)
    revisits = materialize(_find_revisits(captures, min_revisit_bytes), "revisits")
    record = warc_records.serialize_record(captured_at or datetime.now(timezone.utc))
    records = captures.join(revisits, "record_id", "left").select(
        "record_id", "page_id", record.alias("record")
    )
    index_row_type = to_arrow_type(StructType.fromDDL(_INDEX_SCHEMA))

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (
            batch[frame_slice]
            for batch in batches
            for frame_slice in batch_slices(get_lengths(batch["record"]), frame_bytes)
        )
        while index_rows := _write_bundle(frames, bundle_dir, bundle_bytes):
            yield pa.RecordBatch.from_struct_array(pa.array(index_rows, index_row_type))

    records.mapInArrow(write_bundles, _INDEX_SCHEMA).write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive's record index.

    Returns ``record_id``, ``page_id``, ``bundle``, ``frame``, and the record's ``offset`` and
    ``length`` within that frame.
    """
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records in the archive, with the schema of ``warc_records.parse_records``."""
    bundle_dir = _bundle_folder(spark, path)

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in (
            name for batch in batches for name in batch["bundle"].to_pylist()
        ):
            with _open_bundle(bundle_dir, bundle) as file:
                reader = FrameReader(file)
                for frame_index in range(len(reader)):
                    yield pa.record_batch(
                        {"record": list(_iter_records(reader.read(frame_index)))}
                    )

    bundles = read_index(spark, path).select("bundle").distinct()
    repartitioned = bundles.repartitionByRange(shuffle_partitions(spark), "bundle")
    return warc_records.parse_records(
        repartitioned.mapInArrow(read_bundles, "record BINARY")
    )


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them.

    Each record is returned once, even if it is requested or stored multiple times. Null and unknown
    ids are ignored.
    """
    bundle_dir = _bundle_folder(record_ids.sparkSession, path)

    def extract_records(index_rows: pa.Table) -> pa.Table:
        rows_by_frame = index_rows.to_pandas().groupby("frame")
        with _open_bundle(bundle_dir, index_rows["bundle"][0].as_py()) as file:
            reader, records = FrameReader(file), []
            for frame_index, rows in rows_by_frame:
                content = reader.read(frame_index)
                records += (
                    content[start : start + size]
                    for start, size in zip(rows.offset, rows.length)
                )
        return pa.table({"record": records})

    index = read_index(record_ids.sparkSession, path)
    matched = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    bucketed = matched.dropDuplicates(["record_id"]).withColumn(
        "part", expr("frame div 32")
    )
    records = bucketed.groupBy("bundle", "part").applyInArrow(
        extract_records, "record BINARY"
    )
    return warc_records.parse_records(records)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per record, resolving revisits to their payloads."""
    records = materialize(records, "records")
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr("record_id AS refers_to_record", "payload")
    revisits = lookup_join(
        records.where("record_type = 'revisit'").drop("payload"),
        originals.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
    )
    html = col("payload").cast("string").alias("html")
    return responses.unionByName(revisits).select("page_id", "url", html)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``record_id`` that duplicates an earlier payload to its ``original`` capture."""
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url", "record_id")
    eligible = captures.where(length("payload") >= min_bytes)
    keys = materialize(
        eligible.select("sha1", sort_key.alias("capture")), "payload-keys"
    )
    originals = (
        keys.groupBy("sha1")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = lookup_join(
        keys.select("sha1", "capture.record_id"), originals, ["sha1"]
    )
    revisits = duplicates.where("record_id <> original.record_id")
    return revisits.select("record_id", "original").distinct()


def _bundle_folder(spark: SparkSession, path: str) -> str:
    return folders.resolve_arrow_uri(spark, f"{path}/bundles")


def _open_bundle(bundle_dir: str, bundle: str) -> pa.NativeFile:
    file_system, root = fs.FileSystem.from_uri(bundle_dir)
    return file_system.open_input_file(f"{root}/{bundle}")


def _write_bundle(
    frames: Iterator[pa.RecordBatch], bundle_dir: str, bundle_bytes: int
) -> list[tuple]:
    """Write the next frames to a content-addressed bundle and return its index rows."""
    writer, entries = FrameWriter(), []
    for frame in frames:
        content, offsets = to_byte_buffer(frame["record"])
        ids = zip(frame["record_id"].to_pylist(), frame["page_id"].to_pylist())
        locations = (
            (len(writer.frames), start, end - start)
            for start, end in pairwise(offsets.tolist())
        )
        entries += zip(ids, locations)
        writer.add(content.tobytes())
        if writer.size >= bundle_bytes:
            break
    if not entries:
        return []

    file_system, root = fs.FileSystem.from_uri(bundle_dir)
    file_system.create_dir(root)
    temp_path = f"{root}/_{uuid4().hex}.open"
    content_hash = hashlib.sha256()
    with file_system.open_output_stream(temp_path) as file:
        for chunk in (*writer.frames, writer.seek_table()):
            file.write(chunk)
            content_hash.update(chunk)
    bundle_name = f"{content_hash.hexdigest()[:32]}.warc.zst"
    file_system.move(temp_path, f"{root}/{bundle_name}")
    return [(*ids, bundle_name, *location) for ids, location in entries]


def _iter_records(content: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(content):
        header = _RECORD_HEAD.match(content, start)
        end = header.end() + int(header[1]) + len(warc_records.BLANK_LINE)
        yield content[start:end]
        start = end
