"""The Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard tool can read these files sequentially. The seek table allows random access by frame.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, checksum flag and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptArchiveError(ValueError):
    """Raised when stored bytes do not match their seek table, checksum or digest."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Buffers the compressed frames of one file in memory."""

    def __init__(self, level: int = 3):
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []
        self.frames: list[bytes] = []
        self.size = 0

    def add(self, content: bytes) -> None:
        """Compress the content and append it as the next frame."""
        frame = self._compressor.compress(content)
        self.frames.append(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        self.size += len(frame)

    def seek_table(self) -> bytes:
        """Return the encoded seek table, which must be written after the frames."""
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        table = b"".join(self._entries) + footer
        return struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table


class FrameReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        footer_offset = file.size() - footer_size
        footer = (
            file.read_at(footer_size, footer_offset)
            if footer_offset >= 0
            else bytes(footer_size)
        )
        frame_count, flags, magic = struct.unpack(_FOOTER, footer)
        table_size = frame_count * struct.calcsize(_ENTRY)
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or table_size > footer_offset:
            raise CorruptArchiveError(
                "The file does not end in a seek table with checksums"
            )
        self._entries = list(
            struct.iter_unpack(
                _ENTRY, file.read_at(table_size, footer_offset - table_size)
            )
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def __len__(self) -> int:
        return len(self._entries)

    def read(self, frame_idx: int) -> bytes:
        """Return the decompressed content of one frame after verifying its checksum."""
        compressed_size, decompressed_size, checksum = self._entries[frame_idx]
        frame = self._file.read_at(compressed_size, self._starts[frame_idx])
        try:
            content = self._decompressor.decompress(frame, decompressed_size)
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(
                f"Frame {frame_idx} cannot be decompressed"
            ) from error
        if _checksum(content) != checksum:
            raise CorruptArchiveError(f"Frame {frame_idx} does not match its checksum")
        return content
