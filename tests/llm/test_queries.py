"""Validate queries on the sample corpus against reference SQL, the sentencepiece library and held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from tests.support import read_records, rows
from tillhouse.jobs import expected_sql
from tillhouse.llm import queries, tables
from tillhouse.llm.__main__ import main
from tillhouse.sources.tables import SCHEMAS


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
        queries.quality_verdicts,
        queries.benchmark_overlap,
    ],
)
def test_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS | tables.SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(expected_sql(query)).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert rows(actual) == rows(expected)


def test_round_trip_digests_match_sentencepiece(spark, sample_dir):
    tokenizer = SentencePieceProcessor(model_file=queries.resolve_piece_model_path())
    expected = []
    for doc in read_records(sample_dir, "documents"):
        ids = tokenizer.encode(doc["text"] or "", add_eos=True)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), tokenizer.decode(ids))
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.piece_round_trip(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize(
    "query, column, table, truth, fold",
    [
        (queries.document_languages, "lang_pred", "documents", "lang", (0, 5)),
        (queries.quality_scores, "predicted", "labels", "quality", (1, 3)),
    ],
)
def test_model_accuracy_on_held_out_documents(
    spark, sample_dir, query, column, table, truth, fold
):
    labels = {
        record["doc_id"]: record[truth] for record in read_records(sample_dir, table)
    }
    predictions = rows(query(spark, sample_dir), "doc_id", "held_out", column)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0])
        for doc_id, held_out, _ in predictions
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_cli_writes_a_verdict_for_every_page(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, "--output", f"{tmp_path}/verdicts"])
    actual = rows(
        spark.read.parquet(f"{tmp_path}/verdicts"), "page_id", "rule", "verdict"
    )
    verdicts = {host + path: verdict for host, path, verdict in queries.URL_RULES}
    assert [page_id for page_id, _, _ in actual] == sorted(
        page["page_id"] for page in read_records(sample_dir, "pages")
    )
    assert all(
        verdict == verdicts[rule] if rule else verdict in ("allow", "block")
        for _, rule, verdict in actual
    )


def test_assigns_all_documents_to_balanced_shards(spark, sample_dir):
    sharded = queries.document_shards(spark, sample_dir).toArrow()
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_records(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    counts = Counter(rows(sharded, "shard")).values()
    assert rows(sharded, "doc_id", "size", "text_crc32") == expected
    assert len(counts) == 8 and max(counts) - min(counts) <= 1
