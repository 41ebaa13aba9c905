"""Sharding along a Hilbert curve, so that each shard covers a compact range of several columns at once.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    lit,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions.numbers import null_to_zero
from tillhouse.llm.rows import unpack_row, pack_row
from tillhouse.operators import ordered
from tillhouse.session import run_concurrently, get_shuffle_partitions

BITS_PER_DIMENSION = 8
ROWS_PER_FILE = 250_000
# Row numbering uses at least this many slices per shuffle partition to reduce task skew.
SLICES_PER_PARTITION = 8


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add each row's ``curve_index`` over ``dimensions``, its ``shard``, and its gapless 0-based ``slot`` in the shard.

    Shards are contiguous ranges of the curve whose row counts differ by at most one. If ``weight`` names a
    column of positive integers, each shard's total weight instead deviates from the mean by at most the largest
    row weight. A null weight counts as 1. Dimensions may have any sortable type, and nulls sort first.
    Rows in the same curve cell are ordered by ``doc_id`` and can be split across shards and tasks like any
    others. Rows with the same cell and id get adjacent positions in arbitrary order.
    """
    if (
        n_shards < 1
        or not 1 <= len(dimensions) <= 8
        or not 1 <= bits <= min(16, 63 // len(dimensions))
    ):
        raise ValueError(
            "Sharding needs a shard and 1 to 8 dimensions, with 1 to 16 bits each and at most 63 in all."
        )
    row_weight = greatest(col(weight).cast("bigint"), lit(1)) if weight else lit(1)
    n_rows, total_weight = df.agg(F.count("*"), F.sum(row_weight)).first()
    slice_rows = (
        n_rows // (SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        + ordered.SAMPLES_PER_SLICE
    )

    axes = [f"axis_{i}" for i in range(len(dimensions))]
    points = df.select(pack_row(df), "doc_id", row_weight, *dimensions).toDF(
        "row", "doc_id", "load", *axes
    )
    boundaries = run_concurrently(
        df.sparkSession,
        *[partial(_even_cuts, points, axis, bits, n_rows) for axis in axes],
    )
    for axis, axis_boundaries in zip(axes, boundaries):
        points = _quantise_column(points, axis, axis_boundaries, bits)
    indexed = with_hilbert_index(points, axes, bits).drop(*axes)
    window_cols = {"place": ordered.position(), "load_so_far": ordered.total("load")}
    ranked = ordered.with_window_columns(
        indexed, window_cols, order=["curve_index", "doc_id"], slice_rows=slice_rows
    )

    # Assign each row to the shard containing the midpoint of its cumulative weight interval.
    midpoint_x2 = (2 * col("load_so_far") - col("load")).cast("decimal(20,0)")
    ranked = ranked.withColumn(
        "shard",
        call_function("div", midpoint_x2 * n_shards, lit(2 * (total_weight or 1))).cast(
            "int"
        ),
    )
    if weight:
        ranked = ranked.join(
            broadcast(ranked.groupBy("shard").agg(F.min("place").alias("start"))),
            "shard",
        )
    else:
        scaled_offset = col("shard").cast("decimal(10,0)") * (2 * n_rows) + (
            n_shards - 1
        )
        ranked = ranked.withColumn(
            "start", call_function("div", scaled_offset, lit(2 * n_shards)) + 1
        )
    sharded = ranked.withColumn("slot", col("place") - col("start"))
    return unpack_row(sharded, "curve_index", "shard", "slot")


def write_shards(
    sharded: DataFrame,
    path: str,
    dimensions: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write ``assign_shards`` output to a new directory, one slot-sorted file per ``shard=<n>/run=<m>`` partition.

    Returns a manifest with each file's ``shard``, ``run``, ``n_rows`` and the min and max of every dimension.
    Parquet stores the same min/max statistics, so Spark can skip files that cannot match a filter.
    An existing ``run`` column is prefixed with as many underscores as needed to avoid a name collision.
    """
    existing_names, run_alias = {name.lower() for name in sharded.columns}, "_run"
    while run_alias in existing_names:
        run_alias = f"_{run_alias}"
    dimensions = [run_alias if name.lower() == "run" else name for name in dimensions]
    runs = sharded.withColumnRenamed("run", run_alias).withColumn(
        "run", floor(col("slot") / rows_per_file)
    )
    partitioned = runs.repartition("shard", "run").sortWithinPartitions(
        "shard", "run", "slot"
    )
    partitioned.write.partitionBy("shard", "run").parquet(path)
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    written = sharded.sparkSession.read.schema(runs.schema).parquet(path)
    return written.groupBy("shard", "run").agg(F.count("*").alias("n_rows"), *bounds)


def _even_cuts(points: DataFrame, axis: str, bits: int, count: int) -> Column:
    """Split ``count`` rows into ``2 ** bits`` quantile cells and return each non-empty ``cell``'s minimum ``value``."""
    value_counts = points.groupBy(col(axis).alias("value")).agg(
        F.count("*").alias("n_rows")
    )
    ranked = ordered.with_window_columns(
        value_counts, {"so_far": ordered.total("n_rows")}, order=["value"]
    )
    cell = (
        floor((col("so_far") - col("n_rows") / 2) / max(count, 1) * 2**bits)
        .cast("int")
        .alias("cell")
    )
    lower_bounds = (
        ranked.filter(col("value").isNotNull())
        .groupBy(cell)
        .agg(F.min("value").alias("value"))
    )
    boundaries = lower_bounds.agg(
        sort_array(collect_list(struct("cell", "value"))).alias("cuts")
    )
    # Round-trip through JSON to turn the small array into a constant that preserves the column's type.
    return from_json(
        lit(boundaries.select(to_json("cuts")).first()[0]),
        boundaries.schema["cuts"].dataType,
    )


def _quantise_column(
    points: DataFrame, axis: str, boundaries: Column, bits: int
) -> DataFrame:
    """Replace each value of ``axis`` with its quantile cell, using a binary search over ``boundaries``."""
    position = col("passed")
    points = points.withColumn("passed", lit(0))
    for step in (2**bit for bit in reversed(range(bits + 1))):
        should_advance = get(boundaries, position + (step - 1))["value"] <= col(axis)
        points = points.withColumn(
            "passed", position + when(should_advance, step).otherwise(0)
        )
    return with_column_evaluated_once(
        points, axis, null_to_zero(get(boundaries, position - 1)["cell"])
    ).drop("passed")


def with_hilbert_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add ``curve_index``, the Hilbert index on a grid of ``2 ** bits`` cells per axis (Hamilton, 2006).

    Starting at the most significant bit, the point's corner of the current cube is transformed to the curve's
    canonical orientation. There, corners are visited in Gray code order, which gives the next digit of the index.
    """
    n_dims = len(axes)
    digits = sorted(range(2**n_dims), key=_gray)
    entry_points = lit([_gray((digit - 1) & ~1) if digit else 0 for digit in digits])
    rotation_steps = lit(
        [_count_trailing_ones((digit - 1) | 1) + 1 if digit else 1 for digit in digits]
    )
    index, entry, rotation, canonical_corner = map(
        col, ("curve_index", "entry", "rotation", "standard")
    )

    def rotate_left(corner: Column, steps: Column) -> Column:
        shifted = call_function("shiftleft", corner, steps)
        return shifted.bitwiseOR(shiftright(shifted, n_dims)).bitwiseAND(2**n_dims - 1)

    points = points.withColumns(
        {"curve_index": lit(0).cast("bigint"), "entry": lit(0), "rotation": lit(0)}
    )
    for level in reversed(range(bits)):
        corner = sum(getbit(axis, lit(level)) * 2**i for i, axis in enumerate(axes))
        points = points.withColumn(
            "standard", rotate_left(corner.bitwiseXOR(entry), n_dims - rotation)
        ).withColumns(
            {
                "curve_index": index * 2**n_dims + lit(digits)[canonical_corner],
                "entry": entry.bitwiseXOR(
                    rotate_left(entry_points[canonical_corner], rotation)
                ),
                "rotation": (rotation + rotation_steps[canonical_corner]) % n_dims,
            }
        )
    return with_column_evaluated_once(
        points.drop("entry", "rotation", "standard"), "curve_index", index
    )


def _gray(number: int) -> int:
    return number ^ (number >> 1)


def _count_trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1
