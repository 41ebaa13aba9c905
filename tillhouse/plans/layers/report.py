"""The final business summary report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions.numbers import percent, rounded_mean
from tillhouse.load import Load
from tillhouse.plans.activity.services import web_traffic_summary
from tillhouse.plans.customers.cohorts import customer_acquisition
from tillhouse.plans.products.catalogue import low_stock_products
from tillhouse.plans.products.categories import summarise_categories
from tillhouse.plans.shop import AS_OF, ShopTables, is_not_cancelled
from tillhouse.plans.silver.views import endpoint_stats
from tillhouse.session import run_concurrently
from tillhouse.warehouse import Warehouse

TOP_CATEGORIES = 3
TOP_ENDPOINTS = 5


def compute_kpis(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return a single row of order, revenue and inventory KPIs."""
    uncancelled_amount = when(is_not_cancelled(), col("total_amount"))
    sales_kpis = orders.agg(
        count("*").alias("total_orders"),
        count_if("is_cancelled").alias("cancelled_orders"),
        percent(count_if("is_cancelled"), count("*")).alias("cancel_rate_pct"),
        F.sum(uncancelled_amount).alias("gross_revenue"),
        rounded_mean(uncancelled_amount, 2).alias("avg_order_value"),
        count_distinct("customer_id").alias("unique_customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    stock_kpis = inventory.agg(
        count("*").alias("total_skus"),
        count_if("is_low_stock").alias("low_stock"),
        count_if(col("stock_qty") == 0).alias("out_of_stock"),
        percent(count_if("is_low_stock"), count("*")).alias("low_stock_pct"),
        rounded_mean("stock_qty", 1).alias("avg_stock_qty"),
        rounded_mean("days_since_update", 1).alias("avg_days_since_update"),
    )
    return sales_kpis.withColumn(
        "stock", stock_kpis.select(struct("*")).scalar()
    ).select(*sales_kpis.columns, "stock.*")


def business_report(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the report's sections to ``gold.report_<section>``, and return its headline figures."""
    shop = ShopTables(spark, source_dir, as_of)
    load = Load(spark, warehouse)
    categories = summarise_categories(
        shop.order_items(), shop.products(), shop.raw("raw_order_items")
    )
    endpoints = endpoint_stats(spark, source_dir)
    sections = {
        "headline": compute_kpis(shop.orders(), shop.inventory()),
        "top_categories": categories.orderBy(
            "revenue_rank", asc_nulls_last("category")
        ).limit(TOP_CATEGORIES),
        "customer_acquisition": customer_acquisition(spark, source_dir),
        "low_stock": low_stock_products(spark, source_dir, as_of),
        "web_traffic": web_traffic_summary(spark, source_dir),
        "top_endpoints": endpoints.orderBy(
            desc("total_hits"), asc_nulls_last("endpoint")
        ).limit(TOP_ENDPOINTS),
    }
    kpis, *_ = run_concurrently(
        spark,
        *[partial(load.gold, f"report_{name}", df) for name, df in sections.items()],
    )
    return format_output(kpis)
