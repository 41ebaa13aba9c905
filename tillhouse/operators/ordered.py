"""Exact window functions over groups of any size, up to the whole table.

A standard window sorts each group in one task. Here a group too large for that is range-partitioned
into slices by its sort key:

1. A small sample identifies the large groups and sets the slice boundaries. It only affects load
   balancing; every row is processed, and the result does not depend on the boundaries.
2. Each slice is aggregated to one summary row, and a window over those few rows computes each
   slice's carry: the value it takes over from the other slices.
3. A standard window runs within each slice and is merged with that carry.

If the sample finds no large group, only the standard window runs. When a few large groups are mixed
with many small ones, ``apply_by_group_size`` lets the small ones bypass slicing.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc_nulls_last,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.dedup import first_rows
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage import materialize

# Session setting for the minimum average number of rows per slice.
SLICE_ROWS_SETTING = "spark.tillhouse.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
# Caps the total number of boundaries, and so the size of both broadcast tables. Beyond it, slices grow larger.
MAX_BOUNDARIES = 32_768
# Placing a boundary every few samples, instead of at each one, keeps slice sizes roughly equal.
SAMPLES_PER_SLICE = 8
# A group is split only if its estimated size fills at least this many slices.
MIN_SLICES = 2
# Samples are capped in this many independent buckets, so that no task has to read all of them.
SAMPLE_BUCKETS = 1024

SortDirection = Callable[[str], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice and merged across slices."""

    within: Callable[[WindowSpec], Column]
    """Computes the local result over the rows of one slice."""
    summary: Column
    """The aggregate that summarises a whole slice; ``_key`` is the sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry from the summaries of the other slices in its group."""
    merge: Callable[[Column, Column], Column]
    """Combines the local result and the carry, which may be null, into the final result."""


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _make_ranking_function(
    rank_expr: Column, slice_size: Column
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=rank_expr.over,
        summary=slice_size,
        carry=lambda sizes, window: F.sum(sizes).over(_preceding_frame(window)),
        merge=lambda local, carry: local.cast("bigint") + null_to_zero(carry),
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number."""
    return _make_ranking_function(row_number(), count("*"))


def rank() -> SlicedWindowFunction:
    """Return the rank with gaps: one plus the number of rows that sort strictly earlier."""
    return _make_ranking_function(F.rank(), count("*"))


def dense_rank() -> SlicedWindowFunction:
    """Return the rank without gaps: one plus the number of distinct earlier sort keys."""
    return _make_ranking_function(F.dense_rank(), count_distinct("_key"))


def total(column: str) -> SlicedWindowFunction:
    """Return the running sum, ignoring nulls; null until the first non-null value."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(column).over(_cumulative_frame(window)),
        summary=F.sum(column),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        merge=lambda local, carry: coalesce(local + carry, local, carry),
    )


def maximum(column: str) -> SlicedWindowFunction:
    """Return the running maximum."""
    return SlicedWindowFunction(
        within=lambda window: F.max(column).over(_cumulative_frame(window)),
        summary=F.max(column),
        carry=lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        merge=greatest,
    )


def _make_offset_function(
    column: str, offset_fn: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> SlicedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from a missing row.
    wrapped_value = struct(col(column).alias("value"))
    return SlicedWindowFunction(
        within=offset_fn(wrapped_value).over,
        summary=boundary_agg(wrapped_value, "_key"),
        carry=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        merge=lambda local, carry: coalesce(local, carry)["value"],
    )


def previous(column: str) -> SlicedWindowFunction:
    """Return the previous row's value (lag); null for the first row."""
    return _make_offset_function(column, lag, max_by)


def following(column: str) -> SlicedWindowFunction:
    """Return the next row's value (lead); null for the last row."""
    return _make_offset_function(column, lead, min_by)


def with_window_columns(
    rows: DataFrame,
    window_fns: Mapping[str, SlicedWindowFunction],
    *,
    order: Sequence[str],
    by: Sequence[str] = (),
    row_id: Sequence[str] | None = None,
    all_small: bool = False,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add window columns sorted by ``order`` (ascending, nulls first), which must be unique within each group.

    ``row_id`` names the columns that identify a row and defaults to ``order``. Sampling filters on them,
    so passing the key of an upstream deduplication lets Spark push the filter down to the scan. Set
    ``all_small`` to skip sampling if all groups are known to be small. ``slice_rows`` overrides the session setting.
    """
    if all_small:
        return _apply_over_groups(rows, window_fns, by, order, asc_nulls_first)
    return _apply_over_slices(
        rows, window_fns, by, order, asc_nulls_first, row_id or order, slice_rows
    )


def with_descending_ranks(
    rows: DataFrame,
    window_fns: Mapping[str, SlicedWindowFunction],
    *,
    score: str,
    row_id: Sequence[str],
    by: Sequence[str] = (),
    all_small: bool = False,
) -> DataFrame:
    """Add ``rank`` or ``dense_rank`` columns by descending ``score``, nulls last, allowing any number of ties."""
    if all_small:
        return _apply_over_groups(rows, window_fns, by, [score], desc_nulls_last)
    return _apply_over_slices(rows, window_fns, by, [score], desc_nulls_last, row_id)


def apply_by_group_size(
    rows: DataFrame,
    by: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, all_small)`` to small and large groups separately and union the results.

    The small groups are shuffled once, and every window and deduplication within them reuses that
    partitioning. A group is large if it exceeds an average shuffle partition, so the broadcast list of
    large groups is never longer than the number of partitions. A small sample identifies them; it only
    decides how a group's rows are routed, and no row is dropped.
    """
    spark = rows.sparkSession
    rows_per_sample, samples_per_slice = _get_sampling_params(spark)
    group_key = struct(*by)
    sample_counts_df = (
        rows.select(group_key.alias("_group"))
        .sample(1 / rows_per_sample, seed=0)
        .groupBy("_group")
        .count()
    )
    samples_per_partition = sample_counts_df.agg(
        F.sum("count") / get_shuffle_partitions(spark)
    ).scalar()
    hot_keys_df = sample_counts_df.filter(
        col("count")
        >= greatest(samples_per_partition, lit(MIN_SLICES * samples_per_slice))
    ).drop("count")
    arrow_table = hot_keys_df.toArrow()
    if not arrow_table.num_rows:
        return transform(rows.repartition(*by), True)

    hot_keys_df = broadcast(spark.createDataFrame(arrow_table, hot_keys_df.schema))
    small_df, large_df = (
        rows.join(hot_keys_df, group_key == col("_group"), how)
        for how in ("left_anti", "left_semi")
    )
    return transform(small_df.repartition(*by), True).unionByName(
        transform(materialize(large_df), False)
    )


def with_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_slice``, which splits the table by its unique ``order`` into a bounded number of evenly sized ranges."""
    keyed_df = rows.withColumns({"_key": struct(*order), "_draw": xxhash64(*order)})
    return _assign_slices(
        keyed_df, [], *_compute_slice_boundaries(keyed_df, [])
    ).select(*rows.columns, "_slice")


def _get_sampling_params(
    spark: SparkSession, slice_rows: int | None = None
) -> tuple[int, int]:
    """Return the number of rows each sample represents and the number of samples per slice."""
    slice_rows = max(
        1,
        slice_rows or int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))),
    )
    samples_per_slice = min(slice_rows, SAMPLES_PER_SLICE)
    return slice_rows // samples_per_slice, samples_per_slice


def _apply_over_groups(
    rows: DataFrame,
    window_fns: Mapping[str, SlicedWindowFunction],
    by: Sequence[str],
    order: Sequence[str],
    direction: SortDirection,
) -> DataFrame:
    group_window = Window.partitionBy(*by).orderBy(*map(direction, order))
    return rows.withColumns(
        {
            name: fn.merge(fn.within(group_window), lit(None))
            for name, fn in window_fns.items()
        }
    )


def _apply_over_slices(
    rows: DataFrame,
    window_fns: Mapping[str, SlicedWindowFunction],
    by: Sequence[str],
    order: Sequence[str],
    direction: SortDirection,
    row_id: Sequence[str],
    slice_rows: int | None = None,
) -> DataFrame:
    # Wrapping the group key in a struct makes joins on it null-safe.
    group_cols = ["_group"] if by else []
    keyed_df = rows.withColumns(
        {
            "_key": struct(*order),
            "_draw": xxhash64(*row_id),
            **{name: struct(*by) for name in group_cols},
        }
    )
    boundaries_df, max_boundaries = _compute_slice_boundaries(
        keyed_df, group_cols, slice_rows
    )
    if not max_boundaries:
        return _apply_over_groups(rows, window_fns, by, order, direction)

    sliced_df = _assign_slices(keyed_df, group_cols, boundaries_df, max_boundaries)
    summaries_df = (
        sliced_df.filter("_is_cut")
        .groupBy(*group_cols, "_slice")
        .agg(*[fn.summary.alias(name) for name, fn in window_fns.items()])
    )
    summary_window = Window.partitionBy(*group_cols).orderBy(direction("_slice"))
    carries_df = summaries_df.select(
        *group_cols,
        "_slice",
        *[
            fn.carry(col(name), summary_window).alias(f"_carry_{name}")
            for name, fn in window_fns.items()
        ],
    )
    slice_window = Window.partitionBy(*by, "_slice", "_salt").orderBy(
        *map(direction, order)
    )
    merged_cols = [
        fn.merge(fn.within(slice_window), col(f"_carry_{name}")).alias(name)
        for name, fn in window_fns.items()
    ]
    return sliced_df.join(
        broadcast(carries_df), [*group_cols, "_slice"], "left"
    ).select(*rows.columns, *merged_cols)


def take_bounded_sample(keyed_df: DataFrame, one_in: int, most: int) -> DataFrame:
    """Sample about ``1 / one_in`` of the rows by lowest ``_draw`` hash, capped at ``most`` rows in total."""
    num_buckets = min(SAMPLE_BUCKETS, most)
    min_hash = -(2**63)
    sample_df = keyed_df.filter(col("_draw") <= min_hash + (2**64 - 1) // one_in)
    bucketed_df = sample_df.withColumn("_lane", pmod("_draw", lit(num_buckets)))
    return first_rows(
        bucketed_df, ["_lane"], ["_draw"], most // num_buckets, "_place"
    ).drop("_lane", "_place")


def _compute_slice_boundaries(
    keyed_df: DataFrame, group_cols: Sequence[str], slice_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Return the sorted boundaries (``_cuts``) of each large group, and the maximum number in any group.

    The boundaries are collected into a local table, so every pass and every retried task sees the same ones.
    """
    spark = keyed_df.sparkSession
    rows_per_sample, samples_per_slice = _get_sampling_params(spark, slice_rows)
    boundary_keys = F.filter(
        "probed", lambda key, index: index % samples_per_slice == samples_per_slice - 1
    )
    boundaries_df = (
        take_bounded_sample(
            keyed_df.select(*group_cols, "_key", "_draw"),
            rows_per_sample,
            MAX_BOUNDARIES * samples_per_slice,
        )
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("_key")).alias("probed"))
        .filter(size("probed") >= MIN_SLICES * samples_per_slice)
        .select(*group_cols, boundary_keys.alias("_cuts"))
    )
    arrow_table = boundaries_df.toArrow()
    max_boundaries = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py() or 0
    return spark.createDataFrame(arrow_table, boundaries_df.schema), max_boundaries


def _assign_slices(
    keyed_df: DataFrame,
    group_cols: Sequence[str],
    boundaries_df: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add ``_slice``, which increases with the sort key, by binary search over the group's boundaries.

    Rows equal to a boundary get their own slice. A heavily skewed score is sure to become a boundary, and
    since its rows all tie, ``_salt`` can spread them over many tasks without changing any rank.
    """
    if group_cols:
        df = keyed_df.join(broadcast(boundaries_df), list(group_cols), "left")
    else:
        df = keyed_df.withColumn("_cuts", boundaries_df.scalar())
    key = col("_key")
    boundary_idx = col("_passed")
    df = df.withColumn("_passed", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        is_past_boundary = get("_cuts", boundary_idx + (step - 1)) < key
        df = df.withColumn(
            "_passed", boundary_idx + when(is_past_boundary, step).otherwise(0)
        )
    is_on_boundary = get("_cuts", boundary_idx) == key
    sliced_df = df.withColumns(
        {
            "_is_cut": col("_cuts").isNotNull(),
            "_slice": boundary_idx * 2 + when(is_on_boundary, 1).otherwise(0),
            "_salt": when(is_on_boundary, pmod("_draw", lit(MAX_BOUNDARIES))).otherwise(
                0
            ),
        }
    )
    # The optimiser expands a join key into its source expressions, which would double in size with every search step.
    return with_column_evaluated_once(
        sliced_df.drop("_cuts", "_passed"), "_slice", col("_slice")
    )
