"""Tests that archives are standard Zstandard and WARC, are seekable by frame, and round-trip pages."""

import base64
import hashlib
import struct
from datetime import datetime, timezone

import pyarrow as pa
import pytest
import zstandard

from mutuals.llm import warc, warc_records
from mutuals.llm.seekable import CorruptArchiveError, FrameReader, FrameWriter
from tests.llm.support import frame_with_conflicting_columns, prose
from tests.support.frames import frame, in_order, rows_of

CAPTURED_AT = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)
PAGES = [(n, f"https://example.org/é/{n}", prose(n % 90)) for n in range(120)] + [
    (200, None, None),
    (201, "https://example.org/a b", ""),
    (None, "https://example.org/", prose(0)),
    (202, "https://example.org/long", prose(1, words=20_000) + "\r\n\r\n"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "the archive"
    pages_df = frame_with_conflicting_columns(spark, "pages", PAGES).coalesce(2)
    index_df = warc.write_archive(
        pages_df, str(archive_dir), CAPTURED_AT, 1, frame_bytes=4000, bundle_bytes=6000
    )
    return archive_dir, index_df.collect()


def test_index_and_seek_tables_locate_every_record(archive):
    archive_dir, index = archive
    assert (
        len({row.bundle for row in index}) > 2 and max(row.frame for row in index) > 1
    )
    assert {row.bundle for row in index} == {
        file.name for file in (archive_dir / "bundles").iterdir()
    }
    for row in index:
        compressed = (archive_dir / "bundles" / row.bundle).read_bytes()
        frame_count, flags, magic = struct.unpack("<IBI", compressed[-9:])
        seek_table = compressed[-17 - 12 * frame_count : -9]
        assert (flags, magic) == (0x80, 0x8F92EAB1)
        assert struct.unpack("<II", seek_table[:8]) == (
            0x184D2A5E,
            12 * frame_count + 9,
        )
        frame_sizes = [entry[0] for entry in struct.iter_unpack("<III", seek_table[8:])]
        content = zstandard.decompress(
            compressed[sum(frame_sizes[: row.frame]) :][: frame_sizes[row.frame]]
        )
        header, _, body = content[row.offset :][: row.length].partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Record-ID"]) == ("WARC/1.1", row.record_id)
        assert fields["WARC-Date"] == "2025-04-01T12:00:00Z"
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        if fields["WARC-Type"] == "response":
            digest = hashlib.sha1(body[:-4].partition(b"\r\n\r\n")[2]).digest()
            assert (
                fields["WARC-Payload-Digest"]
                == f"sha1:{base64.b32encode(digest).decode()}"
            )


def test_standard_decompressor_reads_all_records(archive):
    compressed = b"".join(
        file.read_bytes() for file in (archive[0] / "bundles").iterdir()
    )
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert content.count(b"WARC/1.1\r\n") == len(PAGES)
    assert content.count(b"WARC-Type: revisit") == 31


def test_pages_round_trip_and_orphaned_bundles_are_ignored(spark, archive):
    archive_dir, index = archive
    orphan = archive_dir / "bundles" / "orphan.warc.zst"
    orphan.write_bytes((archive_dir / "bundles" / index[0].bundle).read_bytes())
    restored = rows_of(warc.restore_pages(warc.read_archive(spark, str(archive_dir))))
    orphan.unlink()
    assert restored == in_order(
        (page_id, (url or "about:blank").replace(" ", "%20"), html or "")
        for page_id, url, html in PAGES
    )


def test_fetches_records_by_id(spark, archive):
    archive_dir, index = archive
    ids = [(row.record_id,) for row in index if row.page_id in (3, 77, 93)] * 2 + [
        (None,),
        ("x",),
    ]
    records_df = warc.fetch_records(
        frame(spark, "record_id STRING", ids), str(archive_dir)
    )
    assert rows_of(records_df.select("page_id", "payload", "refers_to")) == [
        (3, prose(3).encode(), None),
        (77, prose(77).encode(), None),
        (93, None, 3),
    ]


def test_payload_digest_mismatch_raises(spark):
    # The digest deliberately does not match the payload.
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nWARC-Payload-Digest: sha1:A"
    record += "\r\n\r\nHTTP/1.1 200 OK\r\n\r\nx\r\n\r\n"
    records_df = frame(spark, "record STRING", [(record,)])
    with pytest.raises(Exception, match="does not match its digest in <a>"):
        warc_records.parse_records(
            records_df.selectExpr("CAST(record AS BINARY)")
        ).collect()


@pytest.mark.parametrize(
    "damage", [lambda raw: raw[:-1], lambda raw: raw.replace(b"abc", b"abd")]
)
def test_corrupt_archive_raises(damage):
    writer = FrameWriter()
    writer.add(b"abc")
    with pytest.raises(CorruptArchiveError):
        FrameReader(
            pa.BufferReader(damage(writer.frames[0] + writer.seek_table()))
        ).read(0)
