"""Token files in the Zstandard seekable format, with one independent frame per document.

    frame of document 0 | ... | frame of document n-1 | directory | seek table

A document's frame holds its token ids as little-endian unsigned integers. The directory is a
skippable frame with the token id width in bytes (one byte) and the document ids (64 bits each). The
seek table lists each frame's compressed size, decompressed size and checksum (the low 32 bits of
the XXH64 of its content). Any Zstandard tool can decompress a file to the raw token ids.
"""

from __future__ import annotations

import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from purser.llm.arrays import lengths_to_offsets

# Seekable format magic numbers and struct layouts; the directory uses a separate skippable magic.
SEEK_TABLE_MAGIC = 0x184D2A5E
DIRECTORY_MAGIC = 0x184D2A50
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
HEADER, ENTRY, FOOTER = "<II", "<III", "<IBI"
HEADER_BYTES, ENTRY_BYTES, FOOTER_BYTES = map(struct.calcsize, (HEADER, ENTRY, FOOTER))


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(HEADER, magic, len(payload)) + payload


class FrameWriter:
    """Appends documents to a stream; the file is readable once `finish` has been called."""

    def __init__(self, stream: BinaryIO, width: int, level: int = 1) -> None:
        self._stream, self._width = stream, width
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._directory = bytearray([width])

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        content = token_ids.astype(f"<u{self._width}").tobytes()
        self._write(self._compressor.compress(content), content)
        self._directory += struct.pack("<q", doc_id)

    def finish(self) -> None:
        """Write the directory with its checksum, followed by the seek table."""
        directory = bytes(self._directory)
        directory += struct.pack("<I", _checksum(directory))
        self._write(_build_skippable_frame(DIRECTORY_MAGIC, directory), b"")
        footer = struct.pack(
            FOOTER, len(self._entries) // ENTRY_BYTES, CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Reads the seek table and directory on open, then individual frames on demand.

    `doc_ids` lists the documents, and `starts` gives each document's token offset in the file.
    Corrupt data raises ValueError.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, os.SEEK_END) - FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            FOOTER, self._read(table_end, FOOTER_BYTES)
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC) or not num_frames:
            raise ValueError("the token file does not end in a seek table")
        table_start = table_end - num_frames * ENTRY_BYTES
        table = np.frombuffer(
            self._read(table_start, num_frames * ENTRY_BYTES), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(table[:, 0])
        self._checksums = table[:, 2]
        if self._offsets[-1] != table_start - HEADER_BYTES:
            raise ValueError("the seek table does not fit the token file")
        directory = self._frame(num_frames - 1)[HEADER_BYTES:]
        if struct.pack("<I", _checksum(directory[:-4])) != directory[-4:]:
            raise ValueError("the directory of the token file fails its checksum")
        self._width = directory[0]
        self.doc_ids = np.frombuffer(directory[1:-4], "<i8")
        self.starts = lengths_to_offsets(table[:-1, 1] // self._width)

    def ids(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at `frame_index`, verifying their checksum."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise ValueError(
                f"document {self.doc_ids[frame_index]} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise ValueError(f"document {self.doc_ids[frame_index]} fails its checksum")
        return np.frombuffer(content, f"<u{self._width}")

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2].tolist()
        return self._read(start, end - start)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("the token file is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)
