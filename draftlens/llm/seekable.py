"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

Any zstd tool can decompress the whole file, since the seek table and other metadata are stored in skippable frames.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from draftlens.llm.batches import lengths_to_offsets

# Magic numbers and layouts of the Zstandard seekable format, version 0.1.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class SeekableWriter:
    """Appends frames to a stream; `finish` adds the seek table."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self._entries = stream, []
        self._compressor = zstandard.ZstdCompressor(level=3)

    def add_frame(self, content: bytes) -> None:
        """Add a frame that can be decompressed independently."""
        self._add(self._compressor.compress(content), content)

    def add_metadata(self, content: bytes) -> None:
        """Add a skippable metadata frame with its own checksum."""
        self._add(
            _build_skippable_frame(
                _METADATA_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(content),
            ),
            b"",
        )

    def finish(self) -> None:
        """Write the seek table and footer to complete the file."""
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _add(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads individual frames from a file, raising ValueError if a frame is corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(_FOOTER)
        if footer_offset < 0:
            raise ValueError("The file is too short to have a seek table.")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), footer_offset)
        )
        table_size = num_frames * struct.calcsize(_ENTRY)
        if (magic, flags) != (
            _FOOTER_MAGIC,
            _HAS_CHECKSUMS,
        ) or table_size > footer_offset:
            raise ValueError("The file does not end in a seek table with checksums.")
        seek_table = np.frombuffer(
            file.read_at(table_size, footer_offset - table_size), "<u4"
        ).reshape(-1, 3)
        self._file_offsets = lengths_to_offsets(seek_table[:, 0])
        self._checksums = seek_table[:, 2]
        self.content_offsets = lengths_to_offsets(seek_table[:, 1])

    def __len__(self) -> int:
        return len(self._checksums)

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of a frame after verifying its checksum."""
        content = self._decompress(index, skip=0)
        if _checksum(content) != self._checksums[index]:
            raise ValueError(f"Frame {index} is damaged: its checksum differs.")
        return content

    def metadata(self, index: int) -> bytes:
        """Return the decompressed content of a metadata frame."""
        return self._decompress(index, skip=struct.calcsize(_SKIPPABLE_HEADER))

    def _decompress(self, index: int, skip: int) -> bytes:
        start, end = self._file_offsets[index : index + 2].tolist()
        try:
            return self._decompressor.decompress(
                self._file.read_at(end - start - skip, start + skip)
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} is damaged: {error}") from error


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
