"""Write WARC 1.1 records, one per gzip member, and read them starting from any byte offset in a file."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 << 10
_READ_AHEAD_BYTES = 256 << 10
# Deflate stores incompressible data verbatim, in blocks of at most this size separated by block headers.
_MAX_STORED_BLOCK_BYTES = 65_535


class Record(NamedTuple):
    """A WARC record with the byte range of its gzip member. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def compress_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a record and compress it as a single gzip member."""
    fields = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return zlib.compress(
        f"WARC/1.1\r\n{fields}\r\n".encode() + block + _BLANK_LINE, 4, _GZIP_WINDOW_BITS
    )


class ByteRange:
    """An input split of an archive. It includes every record that starts in the range, even if it ends past it."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._data = file.read_at(
            min(end + _READ_AHEAD_BYTES, self._size) - start, start
        )

    def records(self) -> Iterator[Record]:
        """Yield the records in this range. Corruption anywhere in a file makes one of its ranges raise ValueError."""
        offset = 0 if self._start == 0 else self._first_record()
        if offset is None:
            return
        while offset < self._end and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if not self._starts_record(offset):
            raise ValueError(f"The archive is damaged at or just after byte {offset}.")

    def _first_record(self) -> int | None:
        index = -1
        while (
            index := self._data.find(
                _GZIP_MAGIC, index + 1, self._end - self._start + len(_GZIP_MAGIC) - 1
            )
        ) >= 0:
            if self._starts_record(self._start + index):
                return self._start + index
        return None

    def _starts_record(self, offset: int) -> bool:
        """Return whether contiguous valid records run from `offset` to EOF or beyond the maximum stored block size.

        The magic bytes can occur by chance, and a payload that is itself an archive can contain valid records. Such
        nested records are interrupted at the end of the deflate stored block that contains them.
        """
        target_offset = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset = record.end
        return offset >= target_offset

    def _record_at(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            if end >= self._size or not b"WARC/".startswith(content[:5]):
                return None
            chunk = self._read(end)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            end += len(chunk) - len(decompressor.unused_data)
        header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
        fields = _HEADER_FIELD_PATTERN.findall(header_bytes.decode(errors="replace"))
        headers = {name.lower(): " ".join(value.split()) for name, value in fields}
        block = body.removesuffix(_BLANK_LINE)
        is_valid = _VERSION_PATTERN.match(header_bytes) and headers.get(
            "content-length"
        ) == str(len(block))
        return Record(offset, end, headers, block) if is_valid else None

    def _read(self, offset: int) -> bytes:
        buffered = self._data[offset - self._start : offset - self._start + _READ_BYTES]
        return buffered or self._file.read_at(
            min(_READ_AHEAD_BYTES, self._size - offset), offset
        )
