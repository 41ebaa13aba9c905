"""Shipping lead time and packing capacity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_format,
    datediff,
    dayofweek,
    struct,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions.dates import format_year_month
from tillhouse.functions.numbers import percent
from tillhouse.operators import ordered
from tillhouse.operators.dedup import get_first_records
from tillhouse.plans.shop import ShopTables, all_not_null, is_not_cancelled
from tillhouse.session import size_tasks_by_rows
from tillhouse.storage import materialize


def slow_deliveries(
    spark: SparkSession, source_dir: str, promised_days: int = 7
) -> DataFrame:
    """Return orders that took more than ``promised_days`` to ship. Weekdays are numbered from Sunday = 1."""
    delivery_days = datediff("ship_date", "order_date")
    late_orders = ShopTables(spark, source_dir).orders(delivery_days > promised_days)
    return late_orders.select(
        "order_id",
        "order_date",
        "ship_date",
        delivery_days.alias("delivery_days"),
        date_add("order_date", promised_days).alias("due_date"),
        dayofweek("order_date").alias("order_weekday"),
        date_format("order_date", "MMM yyyy").alias("month_label"),
    )


def first_order_shipping(
    spark: SparkSession, source_dir: str, prompt_days: int = 1
) -> DataFrame:
    """Return the monthly percentage of customers' first orders that shipped within ``prompt_days``."""
    orders = ShopTables(spark, source_dir).order_rows(
        is_not_cancelled(), all_not_null("customer_id", "order_date")
    )
    prompt_count = count_if(datediff("ship_date", "order_date").between(0, prompt_days))
    monthly_stats = (
        get_first_records(orders, ["customer_id"], ["order_date", "order_id"])
        .groupBy(format_year_month("order_date").alias("order_month"))
        .agg(
            count("*").alias("first_orders"),
            prompt_count.alias("shipped_promptly"),
            percent(prompt_count, count("*"), 2).alias("prompt_pct"),
        )
    )
    return format_output(monthly_stats)


def daily_capacity_cutoff(
    spark: SparkSession, source_dir: str, capacity_units: int = 1000
) -> DataFrame:
    """Return each day's last order that fits within a packing capacity of ``capacity_units``.

    Uncancelled orders are packed in ``order_id`` order. Only lines with a positive quantity are counted.
    """
    shop = ShopTables(spark, source_dir)
    lines = shop.sold_lines(is_not_cancelled(), all_not_null("order_date")).filter(
        col("quantity") > 0
    )
    # The lines are already sorted by order. Aggregating a struct makes Spark use sort-based aggregation
    # instead of building two hash tables of all the orders in a task.
    order_date = F.max(struct("order_date"))["order_date"]
    units_per_order = lines.groupBy("order_id").agg(
        order_date.alias("order_date"), F.sum("quantity").alias("units")
    )
    with size_tasks_by_rows(
        spark, shop.raw("raw_order_items").count() + shop.raw("raw_orders").count()
    ):
        materialized_units = materialize(units_per_order)
    running_totals = ordered.with_window_columns(
        materialized_units,
        {"packed": ordered.total("units")},
        by=["order_date"],
        order=["order_id"],
    )
    is_within_capacity = col("packed") <= capacity_units
    return running_totals.groupBy(col("order_date").alias("order_day")).agg(
        F.max(when(is_within_capacity, col("order_id"))).alias("last_order_id"),
        count_if(is_within_capacity).alias("packed_orders"),
        F.max(when(is_within_capacity, col("packed")).otherwise(0)).alias(
            "packed_units"
        ),
        count_if(~is_within_capacity).alias("waiting_orders"),
    )
