"""Sequence operators: runs of equal values, consecutive date ranges and next-greater-value search."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    flatten,
    floor,
    get,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    unix_date,
)

from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators import ordered

BLOCK_DAYS = 32


def find_value_runs(df: DataFrame, *, order: str, value: str) -> DataFrame:
    """Find the maximal runs of consecutive rows with the same ``value`` across the whole DataFrame.

    Rows are sorted by ``order`` and ``value`` and must be unique on that pair. Returns ``value``,
    ``run_start``, ``run_end`` and ``run_length``. Runs are detected per slice. Only a slice's first and
    last runs can continue into an adjacent slice, so only those go through the unpartitioned window.
    """
    slice_window = Window.partitionBy("_slice").orderBy(order, value)
    slice_runs = (
        ordered.with_slices(df, [order, value])
        .withColumn("_piece", _run_numbers(lit(False), value, slice_window))
        .groupBy("_slice", "_piece", value)
        .agg(
            F.min(order).alias("run_start"),
            F.max(order).alias("run_end"),
            count("*").alias("run_length"),
        )
    )
    run_no = col("_piece")
    last_run_no = F.max("_piece").over(Window.partitionBy("_slice"))
    slice_runs = slice_runs.withColumn(
        "_at_edge", (run_no == 1) | (run_no == last_run_no)
    )
    merged_runs = (
        slice_runs.filter("_at_edge")
        .withColumn(
            "_run", _run_numbers(run_no > 1, value, Window.orderBy("_slice", "_piece"))
        )
        .groupBy("_run", value)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
        )
        .drop("_run")
    )
    return merged_runs.unionByName(
        slice_runs.filter("NOT _at_edge").select(*merged_runs.columns)
    )


def _run_numbers(force_new_run: Column, value: str, window: WindowSpec) -> Column:
    """Number runs from 1, starting a new run when ``value`` changes or ``force_new_run`` is true."""
    # Wrap the value in a struct to distinguish a null value from the null that lag returns for the first row.
    value_struct = struct(value)
    return count_if(
        force_new_run | ~value_struct.eqNullSafe(lag(value_struct).over(window))
    ).over(window)


def merge_consecutive_dates(df: DataFrame, *, by: Sequence[str], day: str) -> DataFrame:
    """Merge each group's consecutive days into ``start_date``, ``end_date`` and ``day_count``.

    ``df`` must have one row per group and day, so window partition size is bounded by the date range.
    """
    island_key = unix_date(day) - row_number().over(
        Window.partitionBy(*by).orderBy(day)
    )
    return (
        df.withColumn("_anchor", island_key)
        .groupBy(*by, "_anchor")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            count("*").cast("int").alias("day_count"),
        )
        .drop("_anchor")
    )


def with_days_until_greater(
    df: DataFrame, output_col: str, *, by: str, day: str, value: str
) -> DataFrame:
    """Add the number of days until the group's next row with a strictly greater ``value``, or 0 if none.

    ``df`` must have one row per group and day, with no nulls in ``day`` or ``value``. Each group's array
    is therefore bounded by the date range. The array is split into blocks of days. If a row's own block
    has no match, the search skips to the first later block whose maximum exceeds the row's value.
    """
    entry = struct(
        col(day).alias("day"),
        col(value).alias("value"),
        struct(*df.columns).alias("row"),
    )
    block_struct = struct(
        "_block",
        F.max(value).alias("peak"),
        sort_array(collect_list(entry)).alias("days"),
    )
    groups = (
        df.withColumn("_block", floor(unix_date(day) / BLOCK_DAYS))
        .groupBy(by, "_block")
        .agg(block_struct.alias("block"))
        .groupBy(by)
        .agg(sort_array(collect_list("block")).alias("blocks"))
    )

    def find_first(values: Column, condition: Callable[[Column], Column]) -> Column:
        return get(F.filter(values, condition), 0)

    def build_output_row(current: Column, block: Column) -> Column:
        def is_later_and_greater(other: Column) -> Column:
            return (other["day"] > current["day"]) & (other["value"] > current["value"])

        later_block = find_first(
            col("blocks"),
            lambda b: (b["_block"] > block["_block"]) & (b["peak"] > current["value"]),
        )
        next_greater = coalesce(
            find_first(block["days"], is_later_and_greater),
            find_first(later_block["days"], is_later_and_greater),
        )
        return struct(
            current["row"].alias("row"),
            null_to_zero(datediff(next_greater["day"], current["day"])).alias(
                output_col
            ),
        )

    output_rows = transform(
        "blocks",
        lambda block: transform(
            block["days"], lambda current: build_output_row(current, block)
        ),
    )
    return groups.select(inline(flatten(output_rows))).select("row.*", output_col)
