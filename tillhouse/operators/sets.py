"""Set comparisons between two DataFrames of keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when


def flag_set_membership(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs with ``in_left`` and ``in_right`` flags.

    Union, intersection and differences are all filters on the result of this single shuffle. Nulls compare equal.
    """
    tagged = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    return tagged.groupBy(*left.columns).agg(
        bool_or("_left").alias("in_left"), bool_or(~col("_left")).alias("in_right")
    )


def diff_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each distinct row of either snapshot with its ``change_type``: new, deleted or retained."""
    change_type = (
        when(~col("in_left"), "new")
        .when(~col("in_right"), "deleted")
        .otherwise("retained")
    )
    return flag_set_membership(previous, current).select(
        *previous.columns, change_type.alias("change_type")
    )


def count_set_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row of distinct counts: ``either``, ``both``, ``left_only``, ``right_only`` and ``exactly_one``."""
    in_left = col("in_left")
    in_right = col("in_right")
    return flag_set_membership(left, right).agg(
        count("*").alias("either"),
        count_if(in_left & in_right).alias("both"),
        count_if(~in_right).alias("left_only"),
        count_if(~in_left).alias("right_only"),
        count_if(in_left != in_right).alias("exactly_one"),
    )
