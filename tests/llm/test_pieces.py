"""Test the prefix-table encoder and the decoder against the sentencepiece library."""

from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.frames import create_small_df
from tillhouse.llm.piece_model import read_piece_model
from tillhouse.llm.pieces import PieceCodec, decode_ids, encode_texts
from tillhouse.llm.prefix_table import PrefixTable
from tillhouse.llm.queries import resolve_piece_model_path

HYPOTHESIS_SETTINGS = settings(
    database=None, deadline=None, derandomize=True, max_examples=300
)
# Ids of the unknown and control tokens, a single space, and the byte tokens for "é" and the whitespace marker.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 28705, 198, 172, 229, 153, 132]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_piece_model_path())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_piece_model(resolve_piece_model_path()))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text() | st.text(" ▁\n\r\t=-*.aeinrst0é漢😀"), max_size=4))
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    assert [ids.tolist() for ids in codec.encode(texts)] == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_on_vocabulary_and_piece_sequences(codec, library):
    rng = Random(1)
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    texts = pieces + ["".join(rng.choices(pieces, k=6)) for _ in range(20_000)]
    texts += [
        char * count + suffix
        for char in " =-*.a_"
        for count in range(70)
        for suffix in ("", "the")
    ]
    options = {"add_bos": True, "add_eos": True}
    assert [ids.tolist() for ids in codec.encode(texts, **options)] == library.encode(
        texts, **options
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.integers(0, 300)
        | st.sampled_from(EDGE_CASE_TOKEN_IDS)
        | st.integers(0, 31999)
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, library, ids):
    assert codec.decode(np.array(ids, np.int32)) == library.decode(ids)


@pytest.mark.parametrize("copies", [1, 20], ids=["alone", "in step"])
@pytest.mark.parametrize("seed", range(10))
def test_prefix_table_matches_naive_bpe_with_tied_and_unordered_scores(seed, copies):
    rng = Random(seed)
    multi_char_pieces = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab", repeat=size)
    ]
    vocab = {
        piece: token_id
        for token_id, piece in enumerate(["a", "b", *rng.sample(multi_char_pieces, 18)])
    }
    scores = [float(rng.randrange(4)) for _ in vocab]
    text = "".join(rng.choices("ab", k=400))
    pieces = list(text)
    while merge_candidates := [
        (-scores[vocab[a + b]], pos)
        for pos, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in vocab
    ]:
        pos = min(merge_candidates)[1]
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    code_points = np.array([ord(char) for char in text * copies])
    tokens, _ = PrefixTable(vocab, scores).encode(
        code_points, len(text) * np.arange(copies + 1)
    )
    assert tokens.tolist() == [vocab[piece] for piece in pieces] * copies


def test_edge_case_and_long_rows_round_trip(spark, library):
    records = [*EDGE_CASE_ROWS, (1, generate_prose(Random(2), 30_000))]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, records)), resolve_piece_model_path()
    )
    assert rows(encoded_df) == sort_rows(
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in records
    )
    assert rows(decode_ids(encoded_df, resolve_piece_model_path())) == sort_rows(
        (doc_id, text or "") for doc_id, text in records
    )


def test_encode_matches_sentencepiece_on_invalid_utf8(spark, library):
    # Deliberately malformed UTF-8.
    invalid_utf8 = b"a\xff\xe2\x82 b\xed\xa0\x80"
    docs = create_small_df(
        spark, [(1, invalid_utf8)], "doc_id bigint, text binary"
    ).selectExpr("doc_id", "string(text) AS text")
    assert rows(encode_texts(docs, resolve_piece_model_path(), add_eos=False)) == [
        (1, library.encode(invalid_utf8))
    ]


def test_decode_handles_nulls_out_of_range_ids_and_empty_tables(spark):
    records = [(1, None), (2, []), (3, [264, None]), (4, [32_000]), (5, [-1])]
    decoded_df = decode_ids(
        create_small_df(spark, records, "doc_id bigint, ids array<int>"),
        resolve_piece_model_path(),
    )
    assert rows(decoded_df) == [(1, None), (2, ""), (3, "a"), (4, None), (5, None)]
    assert decode_ids(
        encode_texts(documents(spark, []), resolve_piece_model_path()),
        resolve_piece_model_path(),
    ).isEmpty()


def test_rejects_non_bpe_model(tmp_path):
    # Append a synthetic second TrainerSpec message that sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        Path(resolve_piece_model_path()).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not of the merge type"):
        read_piece_model(str(tmp_path / "unigram.model"))
