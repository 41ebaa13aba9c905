"""Test that each pipeline stage removes only the content it targets."""

from random import Random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.frames import create_small_df
from tillhouse.llm.queries import resolve_piece_model_path
from tillhouse.llm.tables import SCHEMAS, read_corpus
from tillhouse.storage import materialize


def write_corpus(spark, corpus_dir, texts, benchmark_items):
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        "benchmark": enumerate(benchmark_items),
    }
    for name, records in tables.items():
        create_small_df(spark, records, SCHEMAS[name]).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = Random(9)
    clean_text = generate_prose(rng, 5)
    short_text = generate_prose(rng, 2)
    long_line = generate_prose(rng, 1, 200)
    benchmark_item = generate_prose(rng, 1)
    texts = [
        clean_text,
        None,
        clean_text.replace(" ", " ## "),
        clean_text,
        f"{short_text}\n{clean_text}",
    ]
    texts += [long_line, f"Also {long_line}", f"{short_text} {benchmark_item}"]
    corpus_dir = write_corpus(spark, tmp_path, texts, [benchmark_item])

    docs, doc_ids_by_stage = read_corpus(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_dtypes = materialize(stage(spark, docs, corpus_dir)), docs.dtypes
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [0, 3, 4, 5, 6, 7],
        [0, 4, 5, 6, 7],
        [0, 4, 5, 7],
        [0, 4, 5],
    ]

    expected_texts = {0: clean_text, 4: short_text, 5: long_line}
    tokenizer = SentencePieceProcessor(model_file=resolve_piece_model_path())
    assert rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    encoded_rows = rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")
    assert encoded_rows == [
        (doc_id, tokenizer.encode(text, add_eos=True))
        for doc_id, text in expected_texts.items()
    ]


def test_intermediate_stages_preserve_edge_case_rows_and_extra_columns(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [], ["unseen"])
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert rows(stage(spark, docs, corpus_dir)) == sort_rows(rows(docs))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
