"""The Zstandard seekable format: independent frames followed by a seek table of their sizes in a skippable frame."""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct formats for the seek table's header, per-frame entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class FrameWriter:
    """Buffers records into frames of at least ``frame_bytes``. Records are never split across frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self.stream = stream
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.pending, self.entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self.entries), len(self.pending)
        self.pending += record
        if len(self.pending) >= self.frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self.pending:
            self._end_frame()
        seek_table = b"".join(self.entries) + struct.pack(
            _FOOTER_FORMAT, len(self.entries), 0, _SEEKABLE_MAGIC
        )
        self.stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self.compressor.compress(self.pending)
        self.stream.write(frame)
        self.entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(self.pending)))
        self.pending = bytearray()


class FrameReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_pos = max(file.size() - footer_size, 0)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(footer_size, footer_pos).ljust(footer_size)
        )
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        if magic != _SEEKABLE_MAGIC or flags or table_size > footer_pos:
            raise ValueError("the file does not end with a plain seek table")
        sizes = struct.iter_unpack(
            _ENTRY_FORMAT, file.read_at(table_size, footer_pos - table_size)
        )
        self.offsets = list(
            accumulate((compressed_size for compressed_size, _ in sizes), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start, end = self.offsets[index : index + 2]
        return self.decompressor.decompress(self.file.read_at(end - start, start))
