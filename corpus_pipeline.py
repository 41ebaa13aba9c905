"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Every stage takes the Spark session, the output of the previous stage, and the corpus directory.
All but the last preserve the input schema. Rows with the same id and text are treated as one
document, rows with a null id are never near duplicates, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.pieces import encode_texts
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.queries import resolve_piece_model_path
from tillhouse.llm.rows import unpack_row, pack_row
from tillhouse.llm.tables import read_corpus
from tillhouse.session import build_session
from tillhouse.storage import ScratchDirectory, materialize, short_lived_results


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows. Update ``n_chars`` for modified documents, or drop them if left blank."""
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", pack_row(docs)))
    is_unchanged = col("n_removed") == 0
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return unpack_row(filtered_df, "text")
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unpack_row(filtered_df.withColumn("n_chars", n_chars), "text", "n_chars")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, plus any with a null id or no words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the SentencePiece ``ids`` ending in EOS, and their count ``n_tokens``."""
    return encode_texts(docs, resolve_piece_model_path()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in cleaning_stages:
            with short_lived_results():
                docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    args = parser.parse_args()
    run(build_session(), args.source_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
