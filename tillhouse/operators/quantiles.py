"""Exact ntile bucketing without a single-partition sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    collect_list,
    least,
    lit,
    size,
    struct,
)

from tillhouse.operators import ordered


def with_ntiles(
    df: DataFrame, ntile_columns: Mapping[str, str], *, key: str, count: int
) -> DataFrame:
    """Add the equivalent of a global ``ntile(count)`` for several numeric measures at once.

    ``ntile_columns`` maps each output column to its measure. Rows are ordered by the measure, nulls first,
    then by the unique ``key``. Only the last row of each bucket is looked up. All rows are then bucketed
    by comparison with those boundaries, which avoids joining the measures back together.
    ``df`` is read several times and should be materialized.
    """
    unpivoted = df.unpivot(key, list(ntile_columns.values()), "measure", "value")
    numbered = ordered.with_window_columns(
        unpivoted,
        {"position": ordered.position()},
        by=["measure"],
        order=["value", key],
        row_id=[key],
    )
    row_count = F.count("*")
    base_size = call_function("div", row_count, lit(count))
    remainder = row_count % count
    boundary_positions = df.agg(
        array(*[base_size * n + least(remainder, lit(n)) for n in range(1, count)])
    )
    boundaries = (
        numbered.filter(array_contains(boundary_positions.scalar(), col("position")))
        .agg(collect_list(struct("measure", struct("value", key).alias("place"))))
        .scalar()
    )

    def compute_ntile(measure: str) -> Column:
        sort_key = struct(
            col(measure).cast(unpivoted.schema["value"].dataType).alias("value"), key
        )
        preceding = F.filter(
            "_tile_ends",
            lambda bound: (bound["measure"] == measure) & (bound["place"] < sort_key),
        )
        return size(preceding) + 1

    with_bounds = df.withColumn("_tile_ends", boundaries)
    return with_bounds.withColumns(
        {name: compute_ntile(measure) for name, measure in ntile_columns.items()}
    ).drop("_tile_ends")
