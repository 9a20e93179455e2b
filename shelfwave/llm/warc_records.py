"""Reading and writing WARC records (ISO 28500), uncompressed or as one gzip member each."""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_END_OF_HEADERS = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_CHUNK_BYTES = 16 * 1024
_HEADER_READ_BYTES = 512

# A gzip header with one extra field, "sl", which holds the compressed and uncompressed sizes.
# This web archive convention lets a reader skip a record without decompressing it.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack(
    "<H2sH", 12, b"sl", 8
)
_SIZE_FIELDS_FORMAT = "<II"
_SIZE_FIELDS_BYTES = struct.calcsize(_SIZE_FIELDS_FORMAT)


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting null headers and escaping header line breaks."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    record = b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            _END_OF_HEADERS,
            block,
            _END_OF_HEADERS,
        ]
    )
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = struct.pack(
        _SIZE_FIELDS_FORMAT,
        len(_GZIP_HEADER_PREFIX) + 2 * _SIZE_FIELDS_BYTES + len(deflated),
        len(record),
    )
    trailer = struct.pack(_SIZE_FIELDS_FORMAT, zlib.crc32(record), len(record))
    return b"".join([_GZIP_HEADER_PREFIX, sizes, deflated, trailer])


class WarcRecord:
    """The record at ``offset``. Its ``headers`` (lowercase names) are read eagerly, its block lazily."""

    def __init__(self, file: BinaryIO, offset: int):
        self.offset, self._file = offset, file
        file.seek(offset)
        prefix = file.read(len(_GZIP_HEADER_PREFIX) + _SIZE_FIELDS_BYTES)
        self._inflater = (
            zlib.decompressobj(_GZIP_WBITS) if prefix.startswith(b"\x1f\x8b") else None
        )
        has_size_field = (
            prefix[3:4] == b"\x04" and prefix[10:16] == _GZIP_HEADER_PREFIX[10:]
        )
        self._stored_size = (
            struct.unpack(_SIZE_FIELDS_FORMAT, prefix[16:])[0]
            if has_size_field
            else None
        )
        file.seek(offset)

        content = b""
        while (
            _END_OF_HEADERS not in content and content[:5] == b"WARC/"[: len(content)]
        ):
            content += self._read(_HEADER_READ_BYTES)
        if not content.startswith(b"WARC/"):
            raise ValueError(f"No WARC record starts at byte {offset}")
        raw_headers, _, self._block_start = content.partition(_END_OF_HEADERS)
        self.headers = parse_headers(raw_headers)
        self.length = int(self.headers["content-length"])
        self._content_size = len(raw_headers) + self.length + 2 * len(_END_OF_HEADERS)
        self._content_read = len(content)

    def block(self) -> bytes:
        """Read and return the record's content block. Can only be called once."""
        chunks = [self._block_start]
        remaining = self.length - len(self._block_start)
        while remaining > 0:
            chunks.append(self._read(remaining))
            remaining -= len(chunks[-1])
            self._content_read += len(chunks[-1])
        self._finish_member()
        return b"".join(chunks)[: self.length]

    def end(self) -> int:
        """Return the next record's offset, decompressing this member only if its size is unknown."""
        if not self._inflater:
            return self.offset + self._content_size
        if self._stored_size:
            return self.offset + self._stored_size
        self._finish_member()
        return self._file.tell() - len(self._inflater.unused_data)

    def _finish_member(self) -> None:
        """Decompress the rest of the gzip member, which also verifies its checksum."""
        while self._inflater and not self._inflater.eof:
            self._content_read += len(self._read(_CHUNK_BYTES))
            if self._content_read > self._content_size:
                raise ValueError(
                    f"The gzip member at byte {self.offset} holds several records"
                )

    def _read(self, max_bytes: int) -> bytes:
        inflater = self._inflater
        if not inflater:
            content = raw = self._file.read(max_bytes)
        elif inflater.eof:
            content = raw = b""
        else:
            raw = inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            content = inflater.decompress(raw, max_bytes)
        if not raw and not content:
            raise ValueError(f"The WARC record at byte {self.offset} is cut off")
        return content


def iter_records(file: BinaryIO, file_size: int) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file. Each is only valid until the iterator advances."""
    offset = 0
    while offset < file_size:
        record = WarcRecord(file, offset)
        yield record
        offset = record.end()
    if offset > file_size:
        raise ValueError("The last WARC record is cut off")


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the status line, lowercasing their names."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
