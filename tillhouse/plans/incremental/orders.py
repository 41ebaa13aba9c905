"""Incremental loads of order changes, using the latest order date in ``bronze.orders`` as the watermark.

Changes keep their ``change_id`` in bronze; it is null for historical rows. To resume an interrupted
load, rerun it: the batch id is reused until the load completes.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions.numbers import null_to_zero
from tillhouse.load import Load, resumable_load
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.shop import ShopTables
from tillhouse.plans.silver import order_table
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import ORDER_COLUMNS, read_source
from tillhouse.storage import ScratchDirectory
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

BRONZE_TABLE = "bronze.orders"
BATCH_LOG = "audit.order_batches"
# The ``_source_file`` value for appended rows.
BATCH_SOURCE = "incremental_batch"


def to_bronze_orders(orders: DataFrame) -> DataFrame:
    """Conform raw orders to the ``bronze.orders`` schema by adding a null ``change_id``."""
    return orders.withColumn("change_id", lit(None).cast("bigint"))


def _seed_bronze(warehouse: Warehouse, source_dir: str) -> None:
    """Seed the bronze table from the order history if it doesn't exist, using a separate batch id."""
    if not warehouse.exists(BRONZE_TABLE):
        history = to_bronze_orders(
            read_source(warehouse.spark, source_dir, "raw_orders")
        )
        Load(warehouse.spark, warehouse).bronze("orders", history, "raw_orders")


def _is_after_watermark(watermark: Column) -> Column:
    return coalesce(col("order_date") > watermark, col("order_date").isNotNull())


def _get_watermark(bronze: DataFrame) -> Column:
    return bronze.agg(F.max("order_date")).scalar()


def _read_prior_batches(load: Load) -> DataFrame:
    """Read bronze excluding the current batch, so that a partial append doesn't advance its watermark."""
    return load.warehouse.read(BRONZE_TABLE).filter(col("_batch_id") != load.batch_id)


def append_missing(load: Load, changes: DataFrame) -> DataFrame:
    """Append changes that aren't already in bronze, and return the bronze table."""
    log.info("Appending to %s under the batch id %s", BRONZE_TABLE, load.batch_id)
    bronze = load.warehouse.read(BRONZE_TABLE)
    new_changes = changes.select("change_id", *ORDER_COLUMNS).join(
        bronze, "change_id", "left_anti"
    )
    return load.warehouse.append(
        BRONZE_TABLE, load.with_lineage(new_changes, BATCH_SOURCE)
    )


def append_after_watermark(load: Load, changes: DataFrame) -> DataFrame:
    """Append changes after the watermark that have an ``order_id``; return the bronze rows matching ``changes``."""
    is_accepted = col("order_id").isNotNull() & _is_after_watermark(
        _get_watermark(_read_prior_batches(load))
    )
    return append_missing(load, changes.filter(is_accepted)).join(
        changes, "change_id", "left_semi"
    )


def append_new_orders(load: Load, changes: DataFrame) -> DataFrame:
    """Append changes after the watermark for orders not yet in bronze; return the rows appended by this run."""
    prior_rows = _read_prior_batches(load)
    current_batch_rows = load.warehouse.read(BRONZE_TABLE).filter(
        col("_batch_id") == load.batch_id
    )
    appended = current_batch_rows.select("change_id", lit(True).alias("is_appended"))
    existing_ids, incoming_ids = (
        df.select("order_id").distinct() for df in (prior_rows, changes)
    )
    # The semi-join lets a small batch be broadcast, so that bronze isn't shuffled.
    loaded_ids = existing_ids.join(incoming_ids, "order_id", "left_semi").withColumn(
        "is_loaded", lit(True)
    )
    not_in_bronze = isnull("is_loaded") & isnull("is_appended")
    flagged_changes = (
        join_dimension(changes, loaded_ids, "order_id", "left")
        .join(appended, "change_id", "left")
        .withColumn("is_past", _is_after_watermark(_get_watermark(prior_rows)))
        .withColumn("is_new", col("is_past") & isnotnull("order_id") & not_in_bronze)
    )
    with ScratchDirectory(load.spark) as scratch:
        flagged_changes = scratch.store(flagged_changes)
        row_counts = flagged_changes.agg(
            count("*").alias("batch_rows"),
            count_if("is_past").alias("past_watermark"),
            count_if("is_new").alias("to_append"),
        )
        bronze, _ = run_concurrently(
            load.spark,
            lambda: append_missing(load, flagged_changes.filter("is_new")),
            lambda: load.report("new_order_append", row_counts),
        )
    return bronze.filter(
        (col("_batch_id") == load.batch_id) & (col("_ingested_at") == load.started_at)
    )


def replay_batches(load: Load, changes: DataFrame) -> DataFrame:
    """Load batches not yet in ``audit.order_batches`` as if run sequentially, and return that log.

    A batch is logged only after its orders are written, so an unlogged batch is reprocessed.
    """
    warehouse = load.warehouse
    if warehouse.exists(BATCH_LOG):
        changes = changes.join(warehouse.read(BATCH_LOG), "batch_no", "left_anti")
    bronze = warehouse.read(BRONZE_TABLE)
    committed_changes = bronze.filter(isnotnull("change_id")).join(
        changes, "change_id", "left_anti"
    )
    with ScratchDirectory(load.spark) as scratch:
        plan = scratch.store(
            _plan_batches(
                bronze.filter(isnull("change_id")).unionByName(committed_changes),
                changes,
            )
        )
        watermarked_changes = changes.join(
            plan.select("batch_no", "watermark"), "batch_no"
        )
        append_missing(
            load, watermarked_changes.filter(_is_after_watermark(col("watermark")))
        )
        # Write a single file so that the log rows are appended atomically.
        return warehouse.append(
            BATCH_LOG, plan.withColumn("_batch_id", lit(load.batch_id)).coalesce(1)
        )


def _plan_batches(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the watermark and row counts that a sequential load would produce, for all batches at once.

    A batch's latest date is either appended or no later than the watermark. The watermark is therefore
    the running maximum of those dates, and both windows process only one row per batch.
    """
    daily_counts = changes.groupBy("batch_no", "order_date").count()
    initial_state = bronze.agg(
        struct(F.max("order_date").alias("watermark"), count("*").alias("rows"))
    ).scalar()
    batch_window = Window.orderBy("batch_no")
    prior_max_date = F.max("latest").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        daily_counts.groupBy("batch_no")
        .agg(F.max("order_date").alias("latest"))
        .select(
            "batch_no",
            greatest(initial_state["watermark"], prior_max_date).alias("watermark"),
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("count"))))

    return (
        daily_counts.join(watermarks, "batch_no")
        .groupBy("batch_no", "watermark")
        .agg(
            F.sum("count").alias("received"),
            count_rows_where(_is_after_watermark(col("watermark"))).alias("appended"),
            count_rows_where(col("order_date") <= col("watermark")).alias("late"),
            count_rows_where(isnull("order_date")).alias("undated"),
        )
        .withColumn(
            "bronze_rows", initial_state["rows"] + F.sum("appended").over(batch_window)
        )
    )


def incremental_order_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Append changes after the watermark to bronze, upsert them into silver, and return the silver table.

    The upsert reads the batch back from bronze, so a failure between the two steps loses no data.
    Missing tables are seeded from the order history; a new silver table then receives every change in bronze.
    """
    shop = ShopTables(spark, source_dir)

    def ingest_to_bronze() -> DataFrame:
        _seed_bronze(load.warehouse, source_dir)
        return append_after_watermark(load, shop.order_changes())

    with resumable_load(spark, warehouse, "orders", batch_id) as load:
        if load.warehouse.exists(order_table.TABLE):
            changes = ingest_to_bronze()
        else:
            run_concurrently(
                spark,
                ingest_to_bronze,
                lambda: order_table.write_orders(load, shop.orders()),
            )
            changes = load.warehouse.read(BRONZE_TABLE).filter(isnotnull("change_id"))
        # Use a separate Load so that upserted rows get a later load timestamp than newly seeded history.
        order_table.upsert_orders(Load(spark, load.warehouse, load.batch_id), changes)
    action = when(isnotnull("first_change_id"), "inserted").when(
        isnotnull("last_change_id"), "updated"
    )
    silver = load.warehouse.read(order_table.TABLE).withColumn(
        "load_action", action.otherwise("kept")
    )
    return format_output(
        silver, *ORDER_COLUMNS, "is_cancelled", "order_value_tier", "load_action"
    )


def incremental_new_order_append(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Append changes after the watermark for orders not yet in bronze, and return the appended rows."""
    with resumable_load(spark, warehouse, "orders", batch_id) as load:
        _seed_bronze(load.warehouse, source_dir)
        appended = append_new_orders(
            load, ShopTables(spark, source_dir).order_changes()
        )
    return format_output(appended, "change_id", *ORDER_COLUMNS, "_source_file")


def watermark_batch_replay(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay a backlog of daily batches with an advancing watermark, and report dropped row counts per batch."""
    load = Load(spark, warehouse)
    _seed_bronze(load.warehouse, source_dir)
    return format_output(
        replay_batches(load, ShopTables(spark, source_dir).order_changes())
    )
