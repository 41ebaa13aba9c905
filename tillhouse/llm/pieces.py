"""Encode texts to SentencePiece ids and decode them, with the same results as the sentencepiece library."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col

from tillhouse.llm.arrays import to_list_array, from_list_array, sizes_to_offsets
from tillhouse.llm.batches import map_texts, broadcast_with_worker_cache
from tillhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
    read_piece_model,
)
from tillhouse.llm.prefix_table import PrefixTable


def encode_texts(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = False,
    add_eos: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and untruncated token ``ids``, plus their ``decoded`` text if ``decode`` is set.

    A null text is treated as empty, and each invalid UTF-8 byte as U+FFFD. Rows are encoded independently,
    so null and duplicate ``doc_id`` values pass through. No shuffle is required.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path)

    def encode_batch(texts: list[bytes]) -> dict:
        ids = get_codec().encode(
            [_decode_utf8_lossy(text) for text in texts], add_bos, add_eos
        )
        return {"ids": ids, "decoded": map(get_codec().decode, ids)}

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_texts(docs, encode_batch, schema)


def decode_ids(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``ids``.

    Null ids and control ids produce no output. The text is null if the array is null or contains
    an out-of-vocabulary id.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                get_codec().decode(np.asarray(ids.values)) if ids.is_valid else None
                for ids in batch["ids"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    source_df = encoded_df.select(
        col("doc_id").cast("bigint"), array_compact("ids").alias("ids")
    )
    return source_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class PieceCodec:
    """Wraps the prefix table with space escaping, byte fallback and control token handling."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._kinds = np.array(model.kinds, np.int8)
        self._table = PrefixTable(
            {model.pieces[i]: i for i in np.flatnonzero(self._kinds == NORMAL)},
            model.scores,
        )
        self._byte_ids = np.array(
            [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._surfaces = pa.array(
            map(self._surface, model.pieces, model.kinds), pa.large_binary()
        )

    def _surface(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes.fromhex(piece[3:5])
        return (
            {CONTROL: "", UNKNOWN: self._model.unknown_surface}
            .get(kind, piece.replace(SPACE_MARKER, " "))
            .encode()
        )

    def encode(
        self, texts: list[str], add_bos: bool = False, add_eos: bool = False
    ) -> list[np.ndarray]:
        padded = [
            " " + text if text and self._model.adds_space else text for text in texts
        ]
        code_points = np.frombuffer(
            "".join(padded).replace(" ", SPACE_MARKER).encode("utf-32-le"), "<u4"
        )
        text_offsets = sizes_to_offsets([len(text) for text in padded])
        is_boundary = self._table.free_borders(code_points)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = self._encode_words(code_points, boundaries)
        prefix_ids = np.array([self._model.bos_id] if add_bos else [], np.int32)
        suffix_ids = np.array([self._model.eos_id] if add_eos else [], np.int32)
        ids_by_text = np.split(
            ids, offsets[np.searchsorted(boundaries, text_offsets[1:])]
        )[:-1]
        return [
            np.concatenate([prefix_ids, token_ids, suffix_ids])
            for token_ids in ids_by_text
        ]

    def _encode_words(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words between ``boundaries``, returning the token ids and each word's offset into them."""
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(code_points)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        content, byte_offsets = _get_bytes_and_offsets(words.dictionary)
        code_points = np.frombuffer(content, "<u4")
        offsets = byte_offsets // 4
        tokens, ends = self._table.encode(code_points, offsets)

        unknown_chars = code_points[ends[tokens < 0]]
        id_counts = np.ones(len(tokens), int)
        id_counts[tokens < 0] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(tokens, id_counts).astype(np.int32)
        ids[ids < 0] = self._byte_ids[
            np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        return from_list_array(
            to_list_array(
                ids, sizes_to_offsets(id_counts)[np.searchsorted(ends, offsets)]
            ).take(words.indices)
        )

    def decode(self, ids: np.ndarray) -> str | None:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            return None
        content, offsets = _get_bytes_and_offsets(self._surfaces.take(ids))
        is_control = self._kinds[ids] == CONTROL
        # Bytes separated by a control token never combine into one character.
        boundaries = [0, *offsets[:-1][is_control].tolist(), len(content)]
        text = "".join(
            _decode_utf8_lossy(content[start:end])
            for start, end in pairwise(boundaries)
        )
        has_space_prefix = bool(text) and self._model.pieces[
            ids[is_control.argmin()]
        ].startswith(SPACE_MARKER)
        return text[1:] if has_space_prefix and self._model.adds_space else text


def _broadcast_codec(spark: SparkSession, model_path: str) -> Callable[[], PieceCodec]:
    return broadcast_with_worker_cache(
        spark,
        lambda fields: PieceCodec(PieceModel(*fields)),
        tuple(read_piece_model(model_path)),
    )


def _get_bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the data bytes and offsets of a newly created (unsliced) array."""
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
