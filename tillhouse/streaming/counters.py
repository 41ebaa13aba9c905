"""Streaming hourly and daily aggregates.

Both tables stay small, with one row per hour or day, so each micro-batch overwrites them in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions.dates import parse_access_log_timestamp, truncate_to_utc_hour
from tillhouse.functions.numbers import null_to_zero
from tillhouse.load import Load
from tillhouse.session import create_isolated_session
from tillhouse.sources.logs import parse_access_log
from tillhouse.storage import ScratchDirectory, SharedPath
from tillhouse.streaming.inbox import FileStreamSource
from tillhouse.warehouse import Warehouse

DAILY_METRICS = ("active_users", "buying_users", "event_count")
SEEN_IDS_SCHEMA = (
    "activity_date date, figure string, id bigint, day_no int, batch_no bigint"
)

# These settings are fixed when the query first starts. One state store is enough for one row per hour.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 1}


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """Aggregate requests, errors and bytes per UTC hour from batch or streaming access log lines."""
    requests = with_column_evaluated_once(
        parse_access_log(lines),
        "hour_start",
        truncate_to_utc_hour(parse_access_log_timestamp("zoned_time")),
    )
    return (
        requests.filter(isnotnull("hour_start"))
        .groupBy("hour_start")
        .agg(
            count("*").alias("requests"),
            count_if(col("status_code") >= 400).alias("errors"),
            null_to_zero(F.sum("response_size")).alias("total_bytes"),
        )
    )


def follow_hourly_traffic(
    warehouse: Warehouse, inbox: FileStreamSource
) -> StreamingQuery:
    """Keep ``gold.hourly_traffic`` current as access log lines arrive."""

    def write_batch(hourly_totals: DataFrame, batch_id: int) -> None:
        Load(warehouse.spark, warehouse).gold("hourly_traffic", hourly_totals)

    hourly_totals = hourly_traffic(
        inbox.read(
            create_isolated_session(warehouse.spark, SMALL_STATE_SETTINGS), "access_log"
        )
    )
    return inbox.start(
        warehouse, "hourly_traffic", hourly_totals, "complete", write_batch
    )


def _extract_distinct_ids(events: DataFrame) -> DataFrame:
    """Return the distinct IDs in ``events`` for each day and metric."""
    user_id = col("user_id")
    id_columns = (
        user_id,
        when(col("event_type") == "purchase", user_id),
        col("event_id"),
    )
    return (
        events.withColumns(
            {
                "activity_date": to_date("ts"),
                **dict(zip(DAILY_METRICS, id_columns, strict=True)),
            }
        )
        .unpivot("activity_date", list(DAILY_METRICS), "figure", "id")
        .dropna()
        .distinct()
    )


def _record_new_ids(
    distinct_ids: DataFrame, seen_ids_dir: str, batch_id: int, scratch: ScratchDirectory
) -> DataFrame:
    """Write the IDs not seen in any earlier batch to ``seen_ids_dir`` and return them.

    The directory is partitioned by day and batch, and only the days in this batch are read. A replayed
    batch ignores and overwrites its own previous output.
    """
    spark = distinct_ids.sparkSession
    epoch_day = unix_date("activity_date")
    new_ids = scratch.store(distinct_ids)
    partition_paths = [
        f"{seen_ids_dir}/day_no={day}"
        for day in new_ids.agg(collect_set(epoch_day)).first()[0]
    ]
    if existing_paths := [
        path for path in partition_paths if SharedPath(spark, path).exists()
    ]:
        seen_ids = (
            spark.read.schema(SEEN_IDS_SCHEMA)
            .option("basePath", seen_ids_dir)
            .parquet(*existing_paths)
        )
        # The semi-join lets Spark broadcast a small batch, which avoids shuffling the day's stored IDs.
        duplicate_ids = seen_ids.filter(col("batch_no") < batch_id).join(
            new_ids, new_ids.columns, "left_semi"
        )
        new_ids = scratch.store(
            new_ids.join(duplicate_ids, new_ids.columns, "left_anti")
        )
    partitioned_ids = new_ids.withColumns(
        {"day_no": epoch_day, "batch_no": lit(batch_id)}
    ).hint("rebalance", "day_no")
    partitioned_ids.write.option("partitionOverwriteMode", "dynamic").parquet(
        seen_ids_dir, "overwrite", ["day_no", "batch_no"]
    )
    return new_ids


def follow_daily_active_users(
    warehouse: Warehouse, inbox: FileStreamSource
) -> StreamingQuery:
    """Keep the exact distinct users, buyers and events per day in ``gold.daily_active_users``.

    The stream has no state. The ids seen so far lie in a table by day, so an event is never too late.
    """
    spark = warehouse.spark
    totals_dir, seen_ids_dir = (
        warehouse.folder("streams", f"daily_active_users_{name}")
        for name in ("totals", "seen")
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        with ScratchDirectory(spark) as scratch:
            counts = (
                _record_new_ids(
                    _extract_distinct_ids(events), seen_ids_dir, batch_id, scratch
                )
                .groupBy("activity_date")
                .agg(
                    *[
                        count_if(col("figure") == metric).alias(metric)
                        for metric in DAILY_METRICS
                    ]
                )
            )
            # Alternate between two directories so that a replayed batch can still read the previous totals.
            previous_path = f"{totals_dir}/{(batch_id - 1) % 2}"
            current_path = f"{totals_dir}/{batch_id % 2}"
            reader = counts.sparkSession.read.schema(counts.schema)
            if batch_id:
                counts = counts.unionByName(reader.parquet(previous_path))
            totals = counts.groupBy("activity_date").agg(
                *[F.sum(metric).alias(metric) for metric in DAILY_METRICS]
            )
            totals.write.parquet(current_path, mode="overwrite")
        Load(spark, warehouse).gold("daily_active_users", reader.parquet(current_path))

    return inbox.start(
        warehouse,
        "daily_active_users",
        inbox.read(spark, "events"),
        "append",
        write_batch,
    )
