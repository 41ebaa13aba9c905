"""Deduplication and top-N selection per key.

Most operators are rank filters, which Spark also applies map-side. Even for a key with a billion
rows, each task therefore shuffles only its own top-ranked rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number, struct

from tillhouse.functions import ColumnOrName


def first_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based row number in ``row_number_col``."""
    ranked_df = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked_df.filter(col(row_number_col) <= limit)


def get_first_records(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Rows that tie on ``order`` must be exact duplicates."""
    return first_rows(df, key, order, 1, "_position").drop("_position")


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``; null sorts as the oldest."""
    return get_first_records(df, key, [desc_nulls_last(name) for name in version_cols])


def deduplicate(df: DataFrame, *key: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are duplicates. Column pruning still applies."""
    return get_first_records(df, key, [lit(0)])


def get_top_records_with_ties(
    df: DataFrame, key: Sequence[str], score: str
) -> DataFrame:
    """Return the rows with the highest ``score`` per key, including ties.

    The number of ties is unbounded, so this uses a join, which Spark can split on skew, instead of a window.
    """
    join_key = struct(*key, score).alias("_entry")
    max_scores_df = df.groupBy(*key).agg(F.max(score).alias(score)).select(join_key)
    return (
        df.select("*", join_key)
        .join(max_scores_df, "_entry", "left_semi")
        .drop("_entry")
    )
