"""Point-in-time lookups against validity periods that may overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    unix_date,
)

BIN_DAYS = 32


def _bin(epoch_day: Column) -> Column:
    return floor(epoch_day / BIN_DAYS)


def join_effective_value(
    days_df: DataFrame,
    periods_df: DataFrame,
    calendar: DataFrame,
    *,
    key: str,
    day: str,
    start: str,
    end: str,
    value: str
) -> DataFrame:
    """Add the ``value`` in effect for each key and ``day``, dropping rows with no matching period.

    Both bounds are inclusive, and a null ``end`` is open-ended. Overlaps resolve to the latest ``start``,
    then the highest ``value``. ``days_df`` has one row per key and day, and ``calendar`` is any table that
    is cheap to scan and contains every ``day`` in ``days_df``.

    Joining on the key alone would cross all its days with all its periods. This binned range join instead
    clips periods to calendar bins and keeps only the highest-priority period for each clipped interval.
    The number of intervals per bin is bounded, regardless of the number of periods.
    """
    epoch_day = unix_date(day)
    start_day = unix_date(start)
    end_day = coalesce(unix_date(end), lit(2**31 - 1))
    overlapping_bins = F.filter(
        "_bins", lambda bin_id: bin_id.between(_bin(start_day), _bin(end_day))
    )
    bin_start = col("_bin") * BIN_DAYS
    intervals_df = (
        periods_df.filter(start_day <= end_day)
        .withColumn("_bins", calendar.agg(collect_set(_bin(epoch_day))).scalar())
        .select(key, start, end, value, explode(overlapping_bins).alias("_bin"))
        .groupBy(
            key,
            "_bin",
            greatest(start_day, bin_start).alias("first"),
            least(end_day, bin_start + (BIN_DAYS - 1)).alias("last"),
        )
        .agg(F.max(struct(start, value)).alias("winner"))
        .groupBy(key, "_bin")
        .agg(collect_list(struct("winner", "first", "last")).alias("_stretches"))
    )

    matching_intervals = F.filter(
        "_stretches",
        lambda interval: epoch_day.between(interval["first"], interval["last"]),
    )
    return (
        days_df.withColumn("_bin", _bin(epoch_day))
        .join(intervals_df, [key, "_bin"])
        .select(
            *days_df.columns,
            array_max(matching_intervals["winner"])[value].alias(value)
        )
        .filter(col(value).isNotNull())
    )
