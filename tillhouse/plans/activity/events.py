"""Patterns in the stream of user events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, to_date, when

from tillhouse.operators.sequences import merge_consecutive_dates, find_value_runs
from tillhouse.plans.shop import all_not_null
from tillhouse.sources.tables import read_source


def repeated_event_runs(
    spark: SparkSession, source_dir: str, min_length: int = 3
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive events of the same type, across all users."""
    events = read_source(spark, source_dir, "events").filter(all_not_null("event_type"))
    runs = find_value_runs(
        events.select("event_id", "event_type").distinct(),
        order="event_id",
        value="event_type",
    )
    return runs.filter(col("run_length") >= min_length).select(
        col("run_start").alias("first_event_id"),
        "event_type",
        col("run_end").alias("last_event_id"),
        "run_length",
    )


def user_status_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group each user's consecutive active days into periods with errors and periods without."""
    had_error = bool_or(col("event_type") == "error")
    daily_status = (
        read_source(spark, source_dir, "events")
        .filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", to_date("ts").alias("day"))
        .agg(when(had_error, "failed").otherwise("succeeded").alias("period_state"))
    )
    periods = merge_consecutive_dates(
        daily_status, by=["user_id", "period_state"], day="day"
    )
    return periods.select(
        "user_id", "start_date", "end_date", "period_state", "day_count"
    )
