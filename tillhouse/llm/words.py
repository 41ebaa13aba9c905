"""Vectorised tokenisation and word hashing for batches of texts."""

import string

import numpy as np

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    get_local_indices,
    mark_run_starts,
)

WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Translation tables for ``bytes.translate`` that map word delimiters to spaces.
CASE_PRESERVING_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
LOWER_CASE_TABLE = CASE_PRESERVING_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordBatch:
    """Tokenised texts stored as flat arrays. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(
        self, texts: list[bytes], translation_table: bytes = CASE_PRESERVING_TABLE
    ) -> None:
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.sizes = self._ends - self._starts
        self.offsets = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)
        self.owners = get_parent_indices(self.counts)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash each word to 64 bits, reading it eight bytes at a time."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        hashes = _mix_hash(
            uint64_view[self._starts] & _BYTE_MASKS[np.minimum(self.sizes, 8)]
        )
        long_word_idx = np.flatnonzero(self.sizes > 8)
        extra_chunks = (self.sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        offsets = 8 * (get_local_indices(extra_chunks) + 1)
        chunks = (
            uint64_view[self._starts[word_idx] + offsets]
            & _BYTE_MASKS[np.minimum(self.sizes[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, _mix_hash(chunks + offsets.astype(np.uint64) * _GOLDEN)
        )
        return _mix_hash(hashes + self.sizes.astype(np.uint64))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of every ``width``-word shingle within a single text."""
        hashes = run_hashes(self.hashes, width)
        starts = np.flatnonzero(self.owners[: len(hashes)] == self.owners[width - 1 :])
        return hashes[starts], starts

    def in_repeats(self, width: int) -> np.ndarray:
        """Return a mask of the words in any ``width``-word shingle that occurs more than once in its text."""
        hashes, starts = self.shingles(width)
        hashes += self.owners[starts]
        order = np.argsort(hashes)
        duplicate_idx = np.flatnonzero(~mark_run_starts(hashes[order]))
        repeat_starts = starts[
            order[np.concatenate([duplicate_idx - 1, duplicate_idx])]
        ]
        is_repeated = np.zeros(len(self.hashes), bool)
        for offset in range(width):
            is_repeated[repeat_starts + offset] = True
        return is_repeated

    def doubled(self) -> np.ndarray:
        """Return a mask of the words that equal the previous word in the same text."""
        return ~mark_run_starts(self.hashes) & ~mark_run_starts(self.owners)

    def passages(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the normalised text of each word range from ``start_indices`` to ``end_indices`` (exclusive)."""
        bounds = zip(
            self._starts[start_indices].tolist(), self._ends[end_indices - 1].tolist()
        )
        return [self._data[start:end] for start, end in bounds]


def run_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a non-negative 63-bit hash of every ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + count]
    return (hashes >> 1).view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)
