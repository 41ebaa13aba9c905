"""Word counts in free text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_max,
    coalesce,
    col,
    element_at,
    get,
    lit,
    lower,
    size,
    sort_array,
    transform,
    when,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.text import tokens
from tillhouse.sources.tables import read_for_parsing


def most_frequent_word(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each document's most frequent word, ignoring case and breaking ties by first occurrence.

    Words are sorted and counted within each document's row to avoid shuffling individual words.
    """

    def get_run_end(word: Column, index: Column) -> Column:
        return when(~word.eqNullSafe(get("sorted", index + 1)), index + 1)

    derived_columns = {
        "words": tokens(lower(coalesce("text", lit("")))),
        "sorted": sort_array("words"),
        # Find each distinct word's last position in the sorted array; successive differences give the counts.
        "ends": array_compact(transform("sorted", get_run_end)),
        "uses": transform(
            "ends", lambda end, index: end - null_to_zero(get("ends", index - 1))
        ),
        "top_count": null_to_zero(array_max("uses")),
    }
    documents = read_for_parsing(spark, source_dir, "documents")
    for name, expr in derived_columns.items():
        documents = with_column_evaluated_once(documents, name, expr)
    top_positions = F.filter(
        "ends", lambda end, index: get("uses", index) == col("top_count")
    )
    top_words = array_intersect(
        "words", transform(top_positions, lambda end: element_at("sorted", end))
    )
    return documents.select(
        "doc_id",
        size("words").cast("bigint").alias("word_count"),
        size("ends").cast("bigint").alias("distinct_words"),
        get(top_words, 0).alias("top_word"),
        col("top_count").cast("bigint"),
    )
