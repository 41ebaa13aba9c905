"""Read the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

# Piece types and protobuf field numbers, as defined by the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BOS_ID = 41
_EOS_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

# Represents a space inside a piece.
SPACE_MARKER = "▁"


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary. A piece's id is its index in ``pieces``, ``scores`` and ``kinds``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    bos_id: int
    eos_id: int
    adds_space: bool
    """Whether a space is prepended to every non-empty text."""
    unknown_surface: str


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback and no input normalisation. Raise ``ValueError`` for any other model."""
    fields = list(_fields(Path(path).read_bytes()))
    entries = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    model = PieceModel(
        pieces=[entry[_TEXT].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=[entry.get(_KIND, NORMAL) for entry in entries],
        bos_id=trainer.get(_BOS_ID, 1),
        eos_id=trainer.get(_EOS_ID, 2),
        adds_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )
    normal_pieces = {
        piece for piece, kind in zip(model.pieces, model.kinds) if kind == NORMAL
    }
    unsupported_conditions = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "maps characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, 1),
        "marks spaces in another way": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1),
        "has user-defined or unused pieces": set(model.kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "lacks characters of its own pieces": set("".join(normal_pieces))
        - normal_pieces,
    }
    if reasons := [
        reason for reason, applies in unsupported_conditions.items() if applies
    ]:
        raise ValueError(
            f"The model {path} is not supported: it {' and '.join(reasons)}."
        )
    return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)
    fixed_sizes = {1: 8, 5: 4}
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        yield field_number, (
            stream.read(fixed_sizes.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def _read_varint(stream: BytesIO) -> int:
    continuation_bit, low_bits = divmod(stream.read(1)[0], 128)
    return low_bits + 128 * _read_varint(stream) if continuation_bit else low_bits
