"""Web archive record formats: read ARC versions 1 and 2, and read and write WARC 1.1."""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from io import BufferedReader, BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from tillhouse.llm.gzip_members import GZIP_MAGIC, ValidMemberReader

# ARC record header patterns by format version. Legacy crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<type>\S.*?) "
)
ARC_HEADER_PATTERNS = {
    b"1": re.compile(_ARC_HEADER_PREFIX + rb"(?P<length>\d{1,12})\r?\n"),
    b"2": re.compile(
        _ARC_HEADER_PREFIX
        + rb"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+) "
        rb"(?P<length>\d{1,12})\r?\n"
    ),
}
VERSION_BLOCK_PREFIX = b"filedesc://"
MAX_LINE_BYTES = 2**20
_HEADERS_END = re.compile(rb"\r?\n\r?\n")


class ArchiveRecord(NamedTuple):
    """An ARC or WARC record, or the location of a read error if ``problem`` is set."""

    offset: int
    """Byte offset of the record in the uncompressed archive."""
    fields: Mapping[str, str] = {}
    block: bytes = b""
    problem: str | None = None


class _PushbackStream:
    """A stream wrapper with a pushback buffer, since the gzip stream cannot seek backwards."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._returned = BytesIO()
        self.position = 0

    def read(self, size: int) -> bytes:
        data = self._returned.read(size) or self._stream.read(size)
        self.position += len(data)
        return data

    def readline(self, limit: int) -> bytes:
        line = self._returned.readline(limit)
        if not line.endswith(b"\n"):
            line += self._stream.readline(limit - len(line))
        self.position += len(line)
        return line

    def take_back(self, data: bytes) -> None:
        self._returned = BytesIO(data + self._returned.read())
        self.position -= len(data)


def read_arc_records(content: bytes) -> Iterator[ArchiveRecord]:
    """Yield the records of a plain or gzipped ARC file with their parsed header fields.

    Each version block sets the format of subsequent headers. Record boundaries depend only on the
    declared length. After an error, parsing resumes at the next valid header line.
    A corrupt gzip member is skipped entirely, and reading resumes at the next valid member.
    """
    return _read_archive(content, _parse_arc_records)


def _parse_arc_records(source: BinaryIO) -> Iterator[ArchiveRecord]:
    stream = _PushbackStream(source)
    version = None
    is_resyncing = False
    while line := stream.readline(MAX_LINE_BYTES):
        offset = stream.position - len(line)
        is_version_block = line.startswith(VERSION_BLOCK_PREFIX)
        if not line.strip():
            continue
        # Length is the last field in both versions, so the looser v1 pattern can read it before the version is known.
        header = _parse_arc_header(line, b"1" if is_version_block else version)
        if header:
            block = _read_block(stream, int(header["length"]))
            terminator = b"" if is_version_block else stream.read(1)
            if is_version_block:
                version = block.partition(b" ")[0]
                header = _parse_arc_header(line, version)
        if not header:
            error = (
                "bad header" if version in ARC_HEADER_PATTERNS else "unknown version"
            )
        elif len(block) < int(header["length"]):
            error = "cut record"
        elif terminator not in b"\r\n":
            error = "wrong length"
        else:
            is_resyncing = False
            yield ArchiveRecord(offset, header, block)
            continue
        if header or not is_resyncing:
            yield ArchiveRecord(offset, problem=error)
        if header:
            stream.take_back(block + terminator)
        is_resyncing = True


def _parse_arc_header(line: bytes, version: bytes | None) -> dict[str, str] | None:
    """Parse header fields, with the date as ISO 8601. Return None on a bad date or invalid header for ``version``."""
    match = version in ARC_HEADER_PATTERNS and ARC_HEADER_PATTERNS[version].fullmatch(
        line
    )
    if not match:
        return None
    fields = {
        name: quote(value, string.punctuation + " ")
        for name, value in match.groupdict().items()
    }
    try:
        timestamp = datetime.fromisoformat(f"{fields['date'][:8]}T{fields['date'][8:]}")
    except ValueError:
        return None
    return fields | {
        "url": fields["url"].replace(" ", "%20"),
        "date": f"{timestamp.isoformat()}Z",
    }


def read_warc_records(content: bytes) -> Iterator[ArchiveRecord]:
    """Yield the records of a plain or gzipped WARC file with lowercased header names."""
    return _read_archive(content, _parse_warc_records)


def _parse_warc_records(stream: BinaryIO) -> Iterator[ArchiveRecord]:
    is_resyncing = False
    while line := stream.readline(MAX_LINE_BYTES):
        offset, fields = stream.tell() - len(line), {}
        while line.startswith(b"WARC/") and (
            header_line := stream.readline(MAX_LINE_BYTES).strip()
        ):
            name, _, value = header_line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        if re.fullmatch("[0-9]{1,12}", length := fields.get("content-length", "")):
            block = _read_block(stream, int(length))
            checksum = fields.get("warc-block-digest", "")
            is_resyncing = False
            if len(block) < int(length):
                yield ArchiveRecord(offset, problem="cut record")
            elif re.fullmatch("sha1:[A-Z2-7]{32}", checksum) and checksum != digest(
                block
            ):
                yield ArchiveRecord(offset, problem="wrong digest")
            else:
                yield ArchiveRecord(offset, fields, block)
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield ArchiveRecord(offset, problem="bad header")


def serialize_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``fields`` set to None and adding the length and digest of ``block``."""
    headers = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Treat non-HTTP input as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    headers_end = match.end() if (match := _HEADERS_END.search(block)) else len(block)
    return block[:headers_end], block[headers_end:]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_archive(
    content: bytes, parse_fn: Callable[[BinaryIO], Iterator[ArchiveRecord]]
) -> Iterator[ArchiveRecord]:
    if not content.startswith(GZIP_MAGIC):
        yield from parse_fn(BytesIO(content))
        return
    reader = ValidMemberReader(content)
    try:
        for record in parse_fn(BufferedReader(reader)):
            while reader.gaps and reader.gaps[0] <= record.offset:
                yield ArchiveRecord(reader.gaps.popleft(), problem="broken compression")
            yield record
    except (EOFError, zlib.error):
        reader.gaps.append(reader.tell())
    yield from (
        ArchiveRecord(offset, problem="broken compression") for offset in reader.gaps
    )


def _read_block(stream: BinaryIO | _PushbackStream, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger a huge up-front allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 2**24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
