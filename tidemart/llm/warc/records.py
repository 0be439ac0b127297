"""Read and write individual WARC records, either uncompressed or as one gzip member per record."""

import io
import struct
import zlib
from collections.abc import Generator, Iterator, Mapping
from itertools import islice
from typing import BinaryIO

VERSION = b"WARC/1.1"
END_OF_RECORD = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose extra field, `ML`, stores the member length in the next 8 bytes. Other
# readers ignore the field; this one uses it to skip a record without decompressing it.
SIZED_MEMBER_HEADER = GZIP_MAGIC + struct.pack(
    "<BBIBBH2sH", 8, 4, 0, 0, 255, 12, b"ML", 8
)
MEMBER_LENGTH = struct.Struct("<Q")
MEMBER_TRAILER = struct.Struct("<II")
# Maximum size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 0xFFFF
SEARCH_BYTES = 1 << 16
READ_BYTES = 4096
HEADER_READ_BYTES = 512
MAX_LINE_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    pass


def serialize_headers(first_line: bytes, headers: Mapping[str, str]) -> bytes:
    """Serialize headers in WARC/HTTP format, percent-encoding embedded line breaks."""
    lines = (f"{name}: {value}" for name, value in headers.items())
    escaped = (
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    return b"\r\n".join([first_line, *escaped, b"", b""])


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    headers_with_length = {**headers, "Content-Length": str(len(block))}
    return serialize_headers(VERSION, headers_with_length) + block + END_OF_RECORD


def gzip_member(content: bytes, level: int) -> bytes:
    compressed = zlib.compress(content, level, wbits=-zlib.MAX_WBITS)
    length = (
        len(SIZED_MEMBER_HEADER)
        + MEMBER_LENGTH.size
        + len(compressed)
        + MEMBER_TRAILER.size
    )
    trailer = MEMBER_TRAILER.pack(zlib.crc32(content), len(content) % 2**32)
    return SIZED_MEMBER_HEADER + MEMBER_LENGTH.pack(length) + compressed + trailer


def read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to a blank line, lowercasing names and joining repeated or folded values."""
    headers, name = {}, ""
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class Record:
    """A WARC record with parsed `headers`. Its block is only readable until the scan advances.

    `offset` is the byte offset in the file of the record, or of the gzip member that contains it.
    """

    def __init__(self, stream: BinaryIO, offset: int):
        self.offset = offset
        self.headers = read_headers(stream)
        self._stream = stream
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(f"The record at byte {offset} has no length")
        self._unread = int(self.headers["content-length"])

    @property
    def is_read(self) -> bool:
        return not self._unread

    def read_block(self) -> bytes:
        return self._read(self._unread)

    def skip_block(self) -> None:
        if self._unread and self._stream.seekable():
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self._read(min(self._unread, 1 << 20))

    def _read(self, size: int) -> bytes:
        content = self._stream.read(size)
        if len(content) < size:
            raise CorruptArchiveError(f"The record at byte {self.offset} is cut off")
        self._unread -= size
        return content


def scan(file: io.BufferedReader, start: int, stop: int) -> Iterator[Record]:
    """Yield the records of the gzip members that start in the byte range [`start`, `stop`).

    Contiguous splits yield each record exactly once; an uncompressed file is treated as a single
    member. Unread blocks are skipped as cheaply as the file format allows.
    """
    if not file.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
        yield from () if start else _iter_records(file)
        return
    file_size = file.seek(0, io.SEEK_END)
    first_offset = _find_first_member(file, start, stop, file_size) if start else 0
    if first_offset == stop:
        return
    next_offset = yield from _members(file, first_offset, stop)
    if next_offset > file_size:
        raise CorruptArchiveError("The last record is cut off")
    # Only this reader knows the next member's true offset, so verify the next split will find it.
    if next_offset != _find_first_member(file, stop, file_size, file_size):
        raise CorruptArchiveError(
            f"The gzip members after byte {stop} can't be told apart"
        )


def _members(file: BinaryIO, offset: int, stop: int) -> Generator[Record, None, int]:
    """Yield records starting at `offset`, and return the first member offset at or after `stop`."""
    while offset < stop:
        file.seek(offset)
        header = file.read(len(SIZED_MEMBER_HEADER) + MEMBER_LENGTH.size)
        member = _GzipMemberReader(file, header)
        decompressed = io.BufferedReader(member, HEADER_READ_BYTES)
        if header.startswith(SIZED_MEMBER_HEADER):
            for record in islice(_iter_records(decompressed, offset), 1):
                yield record
                if record.is_read:
                    # Read to the end of the member to verify its checksum.
                    decompressed.read()
            offset += max(
                MEMBER_LENGTH.unpack_from(header, len(SIZED_MEMBER_HEADER))[0],
                len(header),
            )
        else:
            yield from _iter_records(decompressed, offset)
            offset = file.tell() - len(member.inflater.unused_data)
    return offset


def _find_first_member(file: BinaryIO, start: int, stop: int, file_size: int) -> int:
    """Return the offset of the first member in [`start`, `stop`), or `stop` if there is none."""
    for offset in range(start, stop, SEARCH_BYTES):
        file.seek(offset)
        chunk = file.read(min(SEARCH_BYTES, stop - offset) + len(GZIP_MAGIC) - 1)
        pos = -1
        while (pos := chunk.find(GZIP_MAGIC, pos + 1)) >= 0:
            if _is_member_start(file, offset + pos, file_size):
                return offset + pos
    return stop


def _is_member_start(file: BinaryIO, offset: int, file_size: int) -> bool:
    """Check that consecutive valid members from `offset` exceed one stored block or reach EOF.

    A payload may itself be an archive, whose members can appear verbatim in stored deflate blocks.
    """
    try:
        for record in _members(
            file, offset, min(offset + STORED_BLOCK_BYTES + 1, file_size)
        ):
            record.skip_block()
    except CorruptArchiveError:
        return False
    return True


def _iter_records(
    stream: BinaryIO, member_offset: int | None = None
) -> Iterator[Record]:
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        offset = stream.tell() - len(line) if member_offset is None else member_offset
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"No record starts at byte {offset}")
        record = Record(stream, offset)
        yield record
        record.skip_block()


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, header: bytes):
        self._file, self._waiting = file, header
        self.inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self.inflater.eof:
            compressed = self._waiting or self._file.read(READ_BYTES)
            try:
                content = self.inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"A gzip member is damaged: {error}"
                ) from error
            if not (compressed or content or self.inflater.eof):
                raise CorruptArchiveError("A gzip member is cut off")
            self._waiting = self.inflater.unconsumed_tail
        buffer[: len(content)] = content
        return len(content)
