"""Read a gzip archive member by member, so that a corrupt member does not affect the others."""

import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from io import BytesIO, RawIOBase

# Every member starts with the gzip magic number and the deflate compression method byte.
GZIP_MAGIC = b"\x1f\x8b\x08"
# Compressed bytes to inflate per step. The output is at most about 1000 times larger.
STEP_BYTES = 2**15


class ValidMemberReader(RawIOBase):
    """Decompressed stream of the members that pass their checksums. ``gaps`` holds the offsets of skipped members.

    Corruption at the end of the file raises ``zlib.error`` instead. A final member that is only truncated is
    read as far as possible and then raises ``EOFError``. Zero bytes between members are treated as padding.
    """

    def __init__(self, content: bytes) -> None:
        self.gaps: deque[int] = deque()
        self._pieces = self._read_pieces(content)
        self._current = BytesIO()
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = BytesIO(chunk)
        self._position += size
        return size

    def _read_pieces(self, content: bytes) -> Iterator[bytes]:
        prev_end = 0
        for start, end, chunks in _iter_valid_members(content):
            if content[prev_end:start].strip(b"\0"):
                self.gaps.append(self._position)
            yield from chunks
            prev_end = end
        if trailing_bytes := content[prev_end:].lstrip(b"\0"):
            with suppress(EOFError):
                _validate_member(trailing_bytes, 0)
            yield from (chunk for chunk, _ in _inflate(trailing_bytes, 0))


def _iter_valid_members(content: bytes) -> Iterator[tuple[int, int, Iterable[bytes]]]:
    """Yield the start offset, end offset and decompressed chunks of each valid member.

    Large members are decompressed a second time rather than buffered in memory.
    """
    end = 0
    while (start := content.find(GZIP_MAGIC, end)) >= 0:
        try:
            last_chunk, end = _validate_member(content, start)
        except (EOFError, zlib.error):
            end = start + 1
        else:
            yield start, end, (
                [last_chunk]
                if end - start <= STEP_BYTES
                else (chunk for chunk, _ in _inflate(content, start))
            )


def _validate_member(content: bytes, start: int) -> tuple[bytes, int]:
    """Validate the entire member at ``start`` and return its last chunk and end offset."""
    return deque(_inflate(content, start), maxlen=1).pop()


def _inflate(content: bytes, start: int) -> Iterator[tuple[bytes, int]]:
    """Decompress the member at ``start``, yielding each chunk with the offset reached in ``content``."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        if not (compressed := content[start : start + STEP_BYTES]):
            raise EOFError("The file ends inside a gzip member.")
        start += len(compressed)
        yield decompressor.decompress(compressed), start - len(decompressor.unused_data)
