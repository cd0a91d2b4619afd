"""Reading and writing the upload folder and the line table used as calculation input.

A calculation's friend file is named ``base_file_<calculate_id>_<name>``, and its profile file
``secondary_file_<calculate_id>_<name>``. Characters unsafe in file names are percent-encoded.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from mutuals.functions.lines import is_blank
from mutuals.operators.ordered import Ordered
from mutuals.operators.skew import lookup_join, shuffle_partitions
from mutuals.sources import folders, text
from mutuals.sources.dataset import SCHEMAS
from mutuals.sources.scratch import materialize
from mutuals.sources.stored import StoredTable, empty_dataframe

ID = "calculate_id"
IS_SCORED = "use_secondary_file AND secondary_file_name IS NOT NULL"

_FILE_NAME = "(?s)^(base|secondary)_file_([^_]*)_(.*)$"
_FILE_GLOB = "{base,secondary}_file_*_*"

# Escape path syntax and the extensions that would make Spark read plain text as compressed.
_ESCAPES = {
    "%": "%25",
    "/": "%2F",
    ":": "%3A",
    "\\": "%5C",
    **{
        f".{ext}": f"%2E{ext}"
        for ext in ("bz2", "deflate", "gz", "lz4", "snappy", "zst")
    },
}
_ID_ESCAPES = {**_ESCAPES, "_": "%5F"}


def upload_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the stored table of upload lines, bucketed by calculation id to allow pruning."""
    schema = f"{SCHEMAS['upload_lines']}, file_name STRING, line_form STRING"
    return StoredTable(spark, path, schema, bucket_by=ID)


def store_upload_lines(lines: DataFrame, path: str) -> StoredTable:
    """Overwrite the ``upload_table`` at ``path`` with the numbered lines."""
    table = upload_table(lines.sparkSession, path)
    table.replace(
        lines.unionByName(
            empty_dataframe(table.spark, table.schema), allowMissingColumns=True
        )
    )
    return table


def write_upload_folder(requests: DataFrame, uploads: DataFrame, folder: str) -> None:
    """Write each file that a request uses, including empty files, as headerless UTF-8 text.

    Tasks stream each file to a hidden temporary path and then rename it, so readers never see a
    partial file. The folder must be accessible from every executor through a PyArrow file system.
    """
    files = requests.selectExpr(
        ID,
        f"stack(2, 'base', base_file_name, 'secondary', IF({IS_SCORED}, secondary_file_name, NULL))"
        " AS (file_role, file_name)",
    ).dropna()
    name_parts = _escape(col(ID), _ID_ESCAPES), _escape(col("file_name"), _ESCAPES)
    files = files.withColumn(
        "file", concat_ws("_", "file_role", lit("file"), *name_parts)
    )
    line = concat(text.sanitize_line(col("line_text")), lit("\n"))
    lines = lookup_join(uploads, files, [ID, "file_role"]).select(
        "file", "line_no", line.alias("line")
    )
    contents = lines.union(files.selectExpr("file", "NULL", "''"))
    target_uri = folders.resolve_arrow_uri(requests.sparkSession, folder)
    folders.ensure_folder(requests.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(target_uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, file_rows in groupby(rows, itemgetter(0)):
            temp_path = f"{root}/_{uuid4().hex}"
            with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
                file.writelines(line.encode() for _, line in file_rows)
            file_system.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"file": [name]})

    by_file = (
        contents.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
    )
    by_file.mapInArrow(write_partition, "file STRING").write.format("noop").mode(
        "append"
    ).save()


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines as ``calculate_id``, ``file_role``, ``file_name``, ``line_no`` and ``line_text``.

    Lines are numbered from 1 within each file; large files are processed in slices. An empty file
    yields one row with line number 0 and null text. Files not matching the name pattern are ignored.
    """
    lines = spark.read.schema(text.LINE_SCHEMA).text(folder, pathGlobFilter=_FILE_GLOB)
    indexed = lines.selectExpr(
        "line_text",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place_in_block",
    )
    # Materialize because slicing reads its input twice; coalesce to limit tasks for small files.
    indexed = materialize(
        _with_file_name(indexed).coalesce(shuffle_partitions(spark)), "uploaded-lines"
    )
    ordered = Ordered.in_slices(
        indexed, ["file"], ["file_block_start", "place_in_block"]
    )
    numbered = ordered.running_sum(line_no=lit(1)).result()
    numbered = numbered.select("file", "line_no", "line_text")

    # Empty files produce no rows, so they appear only in Spark's file listing.
    listing = spark.createDataFrame(
        pa.table({"uri": pa.array(lines.inputFiles(), pa.string())})
    )
    empty_files = _with_file_name(listing).join(
        ordered.rows.select("file").distinct(), "file", "left_anti"
    )
    role, calculate_id, name = (
        regexp_extract("file", _FILE_NAME, group) for group in (1, 2, 3)
    )
    return numbered.union(empty_files.selectExpr("file", "0L", "NULL")).select(
        _unescape(calculate_id, _ID_ESCAPES).alias(ID),
        role.alias("file_role"),
        _unescape(name, _ESCAPES).alias("file_name"),
        "line_no",
        "line_text",
    )


def load_upload_folder(spark: SparkSession, folder: str, path: str) -> StoredTable:
    """Overwrite the ``upload_table`` at ``path`` with the lines read from the folder.

    Each line is classified in ``line_form`` as blank, well_formed, malformed or empty_file.
    """
    line = col("line_text")
    line_form = (
        when(line.isNull(), "empty_file")
        .when(is_blank(line), "blank")
        .when(
            (col("file_role") == "base") & text.is_malformed_friend_line(line),
            "malformed",
        )
        .when(
            (col("file_role") != "base") & text.is_malformed_profile_line(line),
            "malformed",
        )
        .otherwise("well_formed")
    )
    return store_upload_lines(
        read_upload_folder(spark, folder).withColumn("line_form", line_form), path
    )


def _with_file_name(rows: DataFrame) -> DataFrame:
    """Replace ``uri`` with its URL-decoded basename as ``file``, preserving plus signs."""
    encoded_name = replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
    return rows.withColumn("file", url_decode(encoded_name)).drop("uri")


def _escape(value: Column, escapes: dict[str, str]) -> Column:
    for substring, replacement in escapes.items():
        value = replace(value, lit(substring), lit(replacement))
    return value


def _unescape(value: Column, escapes: dict[str, str]) -> Column:
    return _escape(value, {escaped: raw for raw, escaped in reversed(escapes.items())})
