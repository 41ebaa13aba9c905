"""Queries that apply the operators to full tables in a corpus directory, returning one row per input row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
)

from tillhouse.frames import create_small_df
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard import find_similar_groups
from tillhouse.llm.language import identify_languages, sample_reference_texts
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.pieces import encode_texts
from tillhouse.llm.quality_classifier import score_quality, train_quality_model
from tillhouse.llm.quality_rules import (
    REPETITIVE,
    TOO_SHORT,
    apply_cascade,
    plan_cascade,
)
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.tables import read_corpus
from tillhouse.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, filter_urls
from tillhouse.storage import materialize

PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 8

# Default URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_similar_groups(read_corpus(spark, source_dir, "documents"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and return each text with its total and removed line counts."""
    cleaned = remove_repeated_lines(
        read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_corpus(spark, source_dir, "documents")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_words = col("n_words")
    base_failed = (n_words < TOO_SHORT.least) | (
        100 * col("n_repeat_words") > REPETITIVE.most * n_words
    )
    evaluated = apply_cascade(docs, plan_cascade(docs), report=metric_names)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def piece_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded = encode_texts(
        read_corpus(spark, source_dir, "documents"),
        resolve_piece_model_path(tokenizer_dir),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_corpus(spark, source_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        docs, sample_reference_texts(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the default rules, falling back to host reputation."""
    return filter_urls(
        read_corpus(spark, source_dir, "pages"),
        create_small_df(spark, URL_RULES, RULE_SCHEMA),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_corpus(spark, source_dir, "documents"),
        read_corpus(spark, source_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", sort_array(col("items").cast("array<string>"))), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_corpus(spark, source_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_quality_model(
        docs, read_corpus(spark, source_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_shards(
    spark: SparkSession, source_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and clustering by language, source and size."""
    content = coalesce("text", lit("")).cast("binary")
    size = length(content).cast("bigint") + 1
    checksum = crc32(content)
    docs = read_corpus(spark, source_dir, "documents")
    metadata = materialize(
        docs.select(
            "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    return assign_shards(metadata, ["lang", "source", "size"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def resolve_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the default SentencePiece model's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id's CRC32 modulo ``of`` equals ``fold``. Null ids yield null and are never trained on."""
    return crc32(col("doc_id").cast("string")) % of == fold
