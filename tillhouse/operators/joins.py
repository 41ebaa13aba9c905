"""Joins that tolerate heavily skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
)

from tillhouse.functions.numbers import null_to_zero
from tillhouse.storage import materialize

GRID_BLOCK_LABELS = 200


def enable_skew_join(dimension_df: DataFrame, *key: str) -> DataFrame:
    """Let adaptive query execution split hot keys when ``dimension_df`` is joined on ``key``.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle.
    A dimension just deduplicated on the join key skips that shuffle, which sends all facts of a hot key
    to one task. Rewriting the key as an equivalent expression forces the shuffle.
    """
    return dimension_df.withColumns({name: greatest(name, name) for name in key})


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension of any size: Spark broadcasts it if it is small, and otherwise splits hot keys."""
    key = [key] if isinstance(key, str) else list(key)
    return fact_df.join(enable_skew_join(dimension_df, *key), key, how)


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or missing from ``parent_df``.

    Only distinct keys are shuffled to find the unmatched ones. These are materialized so that Spark knows
    their size and, in the usual case where there are few, can broadcast them to avoid shuffling the rows.
    """
    unmatched_df = materialize(
        df.select(key)
        .distinct()
        .join(parent_df.select(key).distinct(), key, "left_anti")
    )
    return df.join(
        unmatched_df.toDF("_unknown"), col(key).eqNullSafe(col("_unknown")), "left_semi"
    )


def densify_counts(
    counts_df: DataFrame,
    entities_df: DataFrame,
    labels_df: DataFrame,
    block_size: int = GRID_BLOCK_LABELS,
) -> DataFrame:
    """Return a count for every entity and label pair, filling pairs missing from ``counts_df`` with zero.

    ``entities_df`` and ``labels_df`` each have one column of distinct, non-null values; ``counts_df`` has
    both columns and the count. The dense grid is far larger than its input, so it is exploded last and never
    shuffled. Labels are counted and hashed into blocks of about ``block_size``, which bounds the size of
    every intermediate array and map.
    """
    (entity_col,), (label_col,) = entities_df.columns, labels_df.columns
    (count_col,) = set(counts_df.columns) - {entity_col, label_col}
    labels_df = materialize(labels_df)
    num_blocks = max(1, math.ceil(labels_df.count() / block_size))
    block_id = pmod(F.hash(label_col), lit(num_blocks)).alias("_block")

    block_labels_df = labels_df.groupBy(block_id).agg(
        collect_list(label_col).alias("_labels")
    )
    count_maps_df = counts_df.groupBy(entity_col, block_id).agg(
        map_from_entries(collect_list(struct(label_col, count_col))).alias("_known")
    )
    grid_df = entities_df.withColumn(
        "_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    grid_df = join_dimension(
        grid_df.join(count_maps_df, [entity_col, "_block"], "left"),
        block_labels_df,
        "_block",
    )
    dense_counts = transform(
        "_labels",
        lambda label: struct(
            label.alias(label_col), null_to_zero(col("_known")[label]).alias(count_col)
        ),
    )
    return grid_df.select(entity_col, inline(dense_counts))
