"""Data profiling: column statistics and partition skew."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, struct, when
from pyspark.sql.types import AtomicType, StringType

from tillhouse.frames import create_small_df, union_all
from tillhouse.functions.numbers import null_to_zero, safe_divide


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per scalar column, plus length and padding statistics for strings.

    Each column is scanned separately and pre-aggregated by value before a single shared shuffle.
    """
    columns = [
        (table, field.name, isinstance(field.dataType, StringType))
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    unpivoted_df = union_all(
        tables[table].select(
            lit(index).alias("column_no"), col(name).cast("string").alias("value")
        )
        for index, (table, name, _) in enumerate(columns)
    )
    value, count = col("value"), col("count")
    stats_df = (
        unpivoted_df.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            F.sum(when(value.startswith(" ") | value.endswith(" "), count)).alias(
                "padded_count"
            ),
        )
    )
    metadata_df = create_small_df(
        unpivoted_df.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "column_no int, table_name string, column_name string, is_text boolean",
    )
    is_text = col("is_text")
    return metadata_df.join(stats_df, "column_no", "left").select(
        "table_name",
        "column_name",
        *[
            null_to_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        *[
            when(is_text, col(name)).alias(name)
            for name in ("min_length", "max_length")
        ],
        when(is_text, null_to_zero("padded_count")).alias("padded_count"),
    )


def profile_partitions(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Report the size and most frequent key of each non-empty partition under ``repartition(num_partitions, key)``.

    Rows are counted per key first, so the report is not affected by the skew it measures.
    """
    key_counts_df = df.groupBy(col(key).alias("key")).count()
    top_key = F.max(struct("count", "key"))
    # This matches the formula Spark uses for hash partitioning.
    stats_df = key_counts_df.groupBy(
        pmod(F.hash("key"), lit(num_partitions)).alias("partition_no")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("key_count"),
        F.min("key").cast("string").alias("min_key"),
        F.max("key").cast("string").alias("max_key"),
        top_key["key"].cast("string").alias("heaviest_key"),
        top_key["count"].alias("heaviest_key_rows"),
    )
    total_rows = df.agg(F.count("*")).scalar()
    return stats_df.withColumn(
        "times_fair_share",
        safe_divide(col("row_count") * num_partitions, total_rows, 2),
    )
