"""Token file format: a seekable Zstandard stream of token IDs with a document index.

::

    data frames     independent Zstandard frames of little-endian IDs, 2 or 4 bytes each
    document index  skippable frame: token ID width, then each document's ID and length, compressed
    seek table      skippable frame: each frame's compressed size, decompressed size and checksum,
                    then a footer

The seek table follows the published Zstandard seekable format, so ``zstd -d`` outputs the raw IDs.
Frame size is fixed regardless of document length, so a long document spans several frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from starmart.llm import ragged

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

# The layout and magic numbers of the Zstandard seekable format.
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or a frame fails checksum validation."""


class Writer:
    """Streams documents to a token file, buffering less than one frame of token IDs."""

    def __init__(
        self, sink: BinaryIO, id_bytes: int, frame_tokens: int, level: int
    ) -> None:
        self._sink = sink
        self._id_bytes = id_bytes
        self._frame_bytes = id_bytes * frame_tokens
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = b""
        self._frames: list[tuple[int, int, int]] = []
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]

    def append(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their token IDs, concatenated in document order."""
        self._documents.append(documents)
        data = memoryview(
            self._pending + token_ids.astype(f"<u{self._id_bytes}").tobytes()
        )
        aligned_size = len(data) - len(data) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            self._write_data(data[start : start + self._frame_bytes])
        self._pending = bytes(data[aligned_size:])

    def finish(self) -> None:
        """Flush the last frame, then write the document index and the seek table."""
        if self._pending:
            self._write_data(self._pending)
        index = bytes([self._id_bytes]) + np.concatenate(self._documents).tobytes()
        index = zstandard.ZstdCompressor(write_checksum=True).compress(index)
        self._write_frame(_pack_skippable_frame(_INDEX_MAGIC, index), b"")
        seek_table = np.array(self._frames, _FRAME_DTYPE).tobytes()
        footer = _FOOTER.pack(len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._sink.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))

    def _write_data(self, content: bytes | memoryview) -> None:
        self._write_frame(self._compressor.compress(content), content)

    def _write_frame(self, frame: bytes, content: bytes | memoryview) -> None:
        self._sink.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class Reader:
    """Reads documents from a token file, decompressing and verifying only the frames they span."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        source.seek(0, 2)
        footer_offset = source.tell() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError("the seek table is missing")
        table_bytes = n_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(footer_offset - table_bytes, table_bytes), _FRAME_DTYPE
        )
        self._stored_at = ragged.lengths_to_offsets(self._frames["stored"])
        self._content_at = ragged.lengths_to_offsets(self._frames["size"])
        self._cached = (-1, b"")

        index = _decompress(self._stored(n_frames - 1)[_SKIPPABLE_HEADER.size :])
        self._id_bytes = index[0]
        self.documents = np.frombuffer(index, DOCUMENT_DTYPE, offset=1)
        self.starts = ragged.lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, first: int, last: int) -> np.ndarray:
        """Return the token IDs of the documents at positions ``first`` to ``last``, inclusive."""
        start, end = self.starts[[first, last + 1]] * self._id_bytes
        start_frame = np.searchsorted(self._content_at, start, "right") - 1
        end_frame = np.searchsorted(self._content_at, end)
        content = memoryview(
            b"".join(self._content(i) for i in range(start_frame, end_frame))
        )
        base_offset = self._content_at[start_frame]
        return np.frombuffer(
            content[start - base_offset : end - base_offset], f"<u{self._id_bytes}"
        )

    def _content(self, frame_index: int) -> bytes:
        if self._cached[0] != frame_index:
            content = _decompress(self._stored(frame_index))
            if (len(content), _checksum(content)) != self._frames[frame_index].item()[
                1:
            ]:
                raise CorruptFileError(
                    f"frame {frame_index} doesn't match its checksum"
                )
            self._cached = (frame_index, content)
        return self._cached[1]

    def _stored(self, frame_index: int) -> bytes:
        return self._read(
            int(self._stored_at[frame_index]), int(self._frames["stored"][frame_index])
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is cut short")
        self._source.seek(offset)
        return self._source.read(size)


def _checksum(content: bytes | memoryview) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _decompress(frame: bytes) -> bytes:
    try:
        return zstandard.decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptFileError(str(error)) from error
