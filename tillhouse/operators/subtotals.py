"""Rollups, cubes and other grouping sets with named levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, grouping, lit, when

TOTAL_LABEL = "ALL"


def compute_subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate at several levels in one pass; ``levels`` maps each ``grouping_level`` to its dimensions.

    A rolled-up string dimension is labelled ``ALL``, while nulls in the data remain a separate group.
    Every input row is replicated once per level, so pre-aggregate to the finest grain where the measures allow.
    """
    dimensions = list(
        dict.fromkeys(name for grouping_set in levels.values() for name in grouping_set)
    )
    grouped = df.groupingSets(
        [list(grouping_set) for grouping_set in levels.values()], *dimensions
    ).agg(
        array(*[grouping(name) == 1 for name in dimensions]).alias("_totalled"),
        *measures
    )
    rollup_flags = col("_totalled")
    level_names = [
        when(
            rollup_flags == lit([name not in grouping_set for name in dimensions]),
            level,
        )
        for level, grouping_set in levels.items()
    ]
    labelled = grouped.withColumns(
        {
            name: when(rollup_flags[i], TOTAL_LABEL).otherwise(col(name))
            for i, name in enumerate(dimensions)
        }
    )
    return labelled.select(coalesce(*level_names).alias("grouping_level"), "*").drop(
        "_totalled"
    )
