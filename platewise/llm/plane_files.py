"""A seekable token id file format with per-plane compression. Readable without Spark.

Ids are stored as unsigned 32-bit integers in fixed-length chunks. Each chunk is transposed into
4 byte planes or 32 bit planes, least significant first, with one zstandard frame per plane. High
planes are constant or nearly so and compress very well. All integers are little-endian::

    frames        the planes of the first chunk, then those of the second, ...
    chunk index   uint64: the start offset of each frame, then the end offset of the last
    trailer       uint64 id count, uint32 ids per chunk, uint32 plane count, 8 bytes "IDPLANE1"
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Literal

import numpy as np
import zstandard

ID = np.dtype("<u4")
_OFFSET = np.dtype("<u8")
_TRAILER = "<QII8s"
_MAGIC = b"IDPLANE1"
_PLANE_COUNTS = {"byte": 4, "bit": 32}


@dataclass(frozen=True)
class PlaneLayout:
    """Layout options: ids per chunk (the unit of decompression), plane type and zstd level."""

    chunk_ids: int = 1 << 16
    planes: Literal["byte", "bit"] = "byte"
    level: int = 3

    def __post_init__(self) -> None:
        if self.planes not in _PLANE_COUNTS or self.chunk_ids < 1:
            raise ValueError(
                "planes must be 'byte' or 'bit', and a chunk must hold an id"
            )


class PlaneWriter:
    """Writes ids to an open file, buffering less than one chunk."""

    def __init__(self, file: BinaryIO, layout: PlaneLayout = PlaneLayout()):
        self.size = 0
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(
            level=layout.level, write_checksum=True
        )
        self._waiting = np.empty(0, ID)
        self._offsets = [0]

    def append(self, ids: np.ndarray) -> None:
        """Append ids, writing complete chunks and buffering the remainder."""
        self.size += len(ids)
        ids = np.concatenate([self._waiting, ids.astype(ID)])
        chunk_size = self._layout.chunk_ids
        flush_count = len(ids) - len(ids) % chunk_size
        for chunk in ids[:flush_count].reshape(-1, chunk_size):
            self._write_chunk(chunk)
        self._waiting = ids[flush_count:]

    def finish(self) -> None:
        """Flush any partial chunk, then write the index and trailer."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        num_planes = _PLANE_COUNTS[self._layout.planes]
        self._file.write(np.array(self._offsets, _OFFSET).tobytes())
        self._file.write(
            struct.pack(_TRAILER, self.size, self._layout.chunk_ids, num_planes, _MAGIC)
        )

    def _write_chunk(self, ids: np.ndarray) -> None:
        planes = ids.view(np.uint8).reshape(-1, ID.itemsize).T
        if self._layout.planes == "bit":
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        for plane in np.ascontiguousarray(planes):
            frame = self._compressor.compress(plane)
            self._file.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads arbitrary ranges of ids from an open file. Raises an error if the file is corrupt."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = file.seek(0, 2) - struct.calcsize(_TRAILER)
        trailer = self._bytes(max(trailer_offset, 0), struct.calcsize(_TRAILER))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of token planes")
        self.size, self._chunk_ids, self._planes, _ = struct.unpack(_TRAILER, trailer)
        num_chunks = -(-self.size // self._chunk_ids)
        index_bytes = (num_chunks * self._planes + 1) * _OFFSET.itemsize
        self._offsets = np.frombuffer(
            self._bytes(trailer_offset - index_bytes, index_bytes), _OFFSET
        )
        self._held_number, self._held = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids from ``start``. Sequential reads decompress each chunk only once."""
        if start < 0 or count < 0 or start + count > self.size:
            raise IndexError(
                f"ids {start} to {start + count} are not among the file's {self.size}"
            )
        parts, end = [np.empty(0, ID)], start + count
        while start < end:
            chunk_index, offset = divmod(start, self._chunk_ids)
            parts.append(self._chunk(chunk_index)[offset : offset + end - start])
            start += len(parts[-1])
        return np.concatenate(parts)

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if chunk_index != self._held_number:
            length = min(self._chunk_ids, self.size - chunk_index * self._chunk_ids)
            offsets = self._offsets[chunk_index * self._planes :][
                : self._planes + 1
            ].astype(np.int64)
            compressed = np.frombuffer(
                self._bytes(offsets[0], offsets[-1] - offsets[0]), np.uint8
            )
            frames = np.split(compressed, offsets[1:-1] - offsets[0])
            planes = [
                np.frombuffer(self._decompressor.decompress(f), np.uint8)
                for f in frames
            ]
            if self._planes == _PLANE_COUNTS["bit"]:
                bits = np.unpackbits(planes, axis=1, count=length)
                planes = list(np.packbits(bits, axis=0, bitorder="little"))
            self._held = np.column_stack(planes).ravel().view(ID).reshape(length)
            self._held_number = chunk_index
        return self._held

    def _bytes(self, start: int, count: int) -> bytes:
        self._file.seek(int(start))
        return self._file.read(int(count))
