"""Synthetic documents for testing the corpus operators."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.frames import create_small_df

# Null, empty and blank texts, special characters, null ids, a duplicate row and an id with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "É\x00é a\u00a0b \U0001f600 ǅ İ 漢字 <#>\r\n\r\nAb aB\x1c\x85"),
    (None, "a row without an id"),
    (None, None),
    (9005, "one row twice"),
    (9005, "one row twice"),
    (9006, "the first of two texts"),
    (9006, "and the second"),
    (-7, "x" * 20_000),
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row key hash start end lines removed kept chunk digest node root shard slot place load score ids _key a.b"


def documents(
    spark: SparkSession, records: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, records, "doc_id bigint, text string").coalesce(
        partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES.split()}
    )


def generate_words(
    rng: Random, count: int, syllables: str = "ka lo mi ne su ta ri po de fu gra vel"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: Random, n_lines: int, words_per_line: int = 14) -> str:
    return "\n".join(
        " ".join(generate_words(rng, words_per_line)).capitalize() + "."
        for _ in range(n_lines)
    )
