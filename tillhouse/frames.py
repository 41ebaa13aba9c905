"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


def format_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select a job's output columns and cast decimals to double. Monetary values stay exact until this step.

    If ``columns`` is omitted, select all columns except underscore-prefixed lineage columns.
    """
    schema = df.schema
    output_columns = columns or [
        name for name in schema.names if not name.startswith("_")
    ]
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    return df.select(
        *[
            col(name).cast("double") if name in decimal_columns else name
            for name in output_columns
        ]
    )


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    """Drop the columns whose names start with an underscore."""
    return df.drop(*[name for name in df.columns if name.startswith("_")])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. audit entries) via Arrow, so reading it does not start Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, without letting downstream filters recompute it.

    Predicate pushdown inlines projected expressions into each filter, but never inlines a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all missing required columns, if any."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
