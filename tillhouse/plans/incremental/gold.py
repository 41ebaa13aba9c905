"""Carrying order batches through silver into ``gold.daily_sales`` without summing all days anew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    isnull,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from tillhouse.frames import format_output
from tillhouse.load import Load
from tillhouse.plans.sales.periods import summarise_days, with_rolling_7day_revenue
from tillhouse.plans.shop import ShopTables, is_not_cancelled
from tillhouse.plans.silver import order_table
from tillhouse.storage import ScratchDirectory
from tillhouse.warehouse import Warehouse

TABLE = "gold.daily_sales"
# Batches applied to gold. A batch is logged only after gold is written, so an interrupted one is reprocessed.
BATCH_LOG_TABLE = "audit.refreshed_batches"
LOADED_AT_COLUMN = "_gold_loaded_at"


def _aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate silver orders into daily sales, with each day's latest batch number (including cancelled orders)."""
    latest_batches = orders.groupBy("order_date").agg(
        F.max("last_batch_no").cast("int").alias("last_batch_no")
    )
    same_day = col("order_day").eqNullSafe(col("order_date"))
    return (
        summarise_days(orders.filter(is_not_cancelled()))
        .join(latest_batches, same_day)
        .drop("order_date")
    )


def refresh_days(load: Load, changes: DataFrame) -> None:
    """Recompute daily sales for the changed orders' dates in silver, and update the affected rolling 7-day revenue."""
    warehouse = load.warehouse
    order_date = col("order_date")
    orders = order_table.read_orders(warehouse)
    with ScratchDirectory(load.spark) as scratch:
        # Like the gold table, this has at most one row per date, so it stays small.
        affected_days = scratch.store(
            orders.join(changes, "order_id", "left_semi")
            .select(order_date.alias("day"))
            .distinct()
        )
        date_range = affected_days.agg(
            F.min(unix_date("day")), F.max(unix_date("day"))
        ).first()
        orders_in_range = orders.filter(
            order_date.between(
                *[date_from_unix_date(lit(bound)) for bound in date_range]
            )
            | order_date.isNull()
        )
        affected_orders = orders_in_range.join(
            broadcast(affected_days), order_date.eqNullSafe(col("day")), "left_semi"
        )
        unchanged_sales = warehouse.read(TABLE).join(
            affected_days, col("order_day").eqNullSafe(col("day")), "left_anti"
        )
        daily_sales = with_rolling_7day_revenue(
            _aggregate_daily_sales(affected_orders).unionByName(
                unchanged_sales, allowMissingColumns=True
            )
        )

        # An affected day may no longer have a sales row, so add a marker row to flag the windows that include it.
        markers = affected_days.select(
            col("day").alias("order_day"), lit(True).alias("is_mark")
        )
        rolling_window = Window.orderBy(unix_date("order_day")).rangeBetween(
            -6, Window.currentRow
        )
        loaded_at = when(
            F.max("is_mark").over(rolling_window), load.started_at
        ).otherwise(col(LOADED_AT_COLUMN))
        timestamped = daily_sales.unionByName(
            markers, allowMissingColumns=True
        ).withColumn(LOADED_AT_COLUMN, loaded_at)
        warehouse.replace(
            TABLE, scratch.store(timestamped.filter(isnull("is_mark")).drop("is_mark"))
        )


def incremental_gold_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    runs: int = 3,
) -> DataFrame:
    """Upsert batches not yet applied to gold into silver, and refresh the affected daily sales.

    The backlog is split into at most ``runs`` runs of whole batches and applied in batch order, then change
    order. Late changes are never dropped. A missing silver table is seeded from the order history, and a
    missing gold table from silver. Bronze is not written, so rebuilding silver loses these changes unless
    they were also loaded into bronze.
    """
    shop = ShopTables(spark, source_dir)
    initial_load = Load(spark, warehouse)
    warehouse = initial_load.warehouse
    changes = shop.raw("order_batches")
    if not warehouse.exists(order_table.TABLE):
        warehouse.replace(BATCH_LOG_TABLE, changes.select("batch_no").limit(0))
        order_table.write_orders(initial_load, shop.orders())
    if not warehouse.exists(TABLE):
        initial_load.gold(
            "daily_sales", _aggregate_daily_sales(order_table.read_orders(warehouse))
        )
    if warehouse.exists(BATCH_LOG_TABLE):
        changes = changes.join(warehouse.read(BATCH_LOG_TABLE), "batch_no", "left_anti")

    with ScratchDirectory(spark) as scratch:
        changes = scratch.store(changes)
        percentiles = [run_no / runs for run_no in range(1, runs + 1)]
        upper_bounds = (
            changes.select("batch_no")
            .distinct()
            .agg(percentile_approx("batch_no", percentiles))
            .first()[0]
        )
        for upper_bound in sorted(set(upper_bounds or [])):
            load, run_changes = Load(spark, warehouse), changes.filter(
                col("batch_no") <= upper_bound
            )
            order_table.upsert_orders(load, run_changes, by_batch=True)
            refresh_days(load, run_changes)
            warehouse.append(BATCH_LOG_TABLE, run_changes.select("batch_no").distinct())
            changes = changes.filter(col("batch_no") > upper_bound)
    return format_output(warehouse.read(TABLE))
