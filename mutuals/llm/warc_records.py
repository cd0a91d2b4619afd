"""Serialize and parse WARC 1.1 response and revisit records using column expressions."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    get,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    substr,
    substring,
    translate,
    when,
)

BLANK_LINE = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = " \t\r\n"

# The base-32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_captures(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload``, its ``sha1`` and a ``record_id`` for each page.

    The record id is derived deterministically from the page id, URL and payload hash.
    """
    url = coalesce("url", lit("about:blank"))
    for character in _UNSAFE_HEADER_CHARS:
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("sha1"),
    )
    id_hash = md5(concat_ws(" ", "sha1", "url", "page_id"))
    uuid = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return captures.withColumn("record_id", concat(lit("<urn:uuid:"), uuid, lit(">")))


def serialize_record(captured_at: datetime) -> Column:
    """Serialize a capture to bytes: a revisit record if it has an ``original``, else a response."""
    date = lit(captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = col("original").isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Truncated": when(is_revisit, "length"),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("original.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(_build_header("WARC/1.1", fields), http_header, body, lit(BLANK_LINE))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into columns.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``payload_bytes``
    and ``payload_digest`` (both describing the full payload), ``payload`` for responses, and
    ``refers_to_record`` and ``refers_to`` (the original record and page ids) for revisits.

    Evaluating ``payload_digest`` raises an error if a response's payload does not match the digest
    in its header.
    """
    trimmed_length = length("record") - len(BLANK_LINE)
    records = records.select(substring("record", 1, trimmed_length).alias("record"))
    for header in ("warc", "http"):
        end = expr("instr(CAST(record AS STRING), '\\r\\n\\r\\n') + 3")
        records = records.withColumn(
            header, substring(col("record").cast("string"), 1, end)
        )
        records = records.withColumn(
            "record", substr("record", octet_length(header) + 1)
        )

    def get_field(name: str, header: str = "warc") -> Column:
        return get(regexp_extract_all(header, lit(f"\n{name}: ([^\r]*)")), 0)

    is_response = col("record_type") == "response"
    expected_digest = substr(get_field("WARC-Payload-Digest"), lit(len("sha1:") + 1))
    record_id = get_field("WARC-Record-ID")
    error_message = concat(lit("The payload does not match its digest in "), record_id)
    is_valid = ~is_response | (_hex_to_base32(col("sha1")) == expected_digest)
    size = when(is_response, length("record")).otherwise(
        get_field("Content-Length", "http")
    )
    typed_records = records.withColumns(
        {"record_type": get_field("WARC-Type"), "sha1": sha1("record")}
    )
    return typed_records.select(
        record_id.alias("record_id"),
        "record_type",
        get_field("Page-ID").cast("bigint").alias("page_id"),
        get_field("WARC-Target-URI").alias("url"),
        get_field("WARC-Date").cast("timestamp").alias("captured_at"),
        size.cast("bigint").alias("payload_bytes"),
        when(is_valid, expected_digest)
        .otherwise(raise_error(error_message))
        .alias("payload_digest"),
        when(is_response, col("record")).alias("payload"),
        get_field("WARC-Refers-To").alias("refers_to_record"),
        get_field("Refers-To-Page-ID").cast("bigint").alias("refers_to"),
    )


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header as bytes: the start line, one line per non-null field, and a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _hex_to_base32(sha1_hex: Column) -> Column:
    hex_chunks = (substring(sha1_hex, start, 10) for start in range(1, 40, 10))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)
