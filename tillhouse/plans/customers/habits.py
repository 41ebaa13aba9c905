"""Purchase behaviour: gaps between orders, repeat purchases, category coverage and sales channel overlap."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    isnull,
    lead,
    min_by,
    struct,
    when,
)

from tillhouse.functions.dates import days_before
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import densify_counts, join_dimension
from tillhouse.operators.sets import count_set_overlap
from tillhouse.plans.shop import (
    AS_OF,
    ShopTables,
    all_not_null,
    is_not_cancelled,
    with_category,
)


def purchase_gaps(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each customer's longest and average gap between order dates, and days since the last order."""
    orders = ShopTables(spark, source_dir).order_rows(
        all_not_null("customer_id", "order_date")
    )
    # Deduplicate to one row per day so that even the busiest customer's window is bounded by the date range.
    order_dates = orders.select("customer_id", "order_date").distinct()
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gap = col("gap")
    gap_sort_key = when(gap.isNotNull(), struct(-gap, "order_date"))
    return (
        order_dates.withColumn("gap", datediff(next_order_date, "order_date"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_days"),
            F.max(gap).alias("longest_gap_days"),
            min_by("order_date", gap_sort_key).alias("gap_start"),
            avg(gap).alias("avg_gap_days"),
            days_before(as_of, F.max("order_date")).alias("days_inactive"),
        )
    )


def repeat_purchase_pairs(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find customer-product pairs that appear in at least ``min_orders`` non-cancelled orders."""
    shop = ShopTables(spark, source_dir)
    order_lines = shop.raw("raw_order_items").filter(all_not_null("product_id"))
    purchases = join_dimension(
        order_lines,
        shop.orders(is_not_cancelled(), all_not_null("customer_id")),
        "order_id",
    )
    # The grouping key is nearly unique per line, so a distinct count would hold each line in two more hash tables.
    return (
        deduplicate(
            purchases.select("order_id", "product_id", "customer_id"),
            "order_id",
            "product_id",
        )
        .groupBy("customer_id", "product_id")
        .agg(count("*").alias("order_count"))
        .filter(col("order_count") >= min_orders)
    )


def customer_category_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count order lines for every customer and category, including zeros, to show cross-sell opportunities."""
    shop = ShopTables(spark, source_dir)
    products = shop.products().filter(all_not_null("category"))
    line_counts = (
        with_category(shop.sold_lines(all_not_null("customer_id")), products)
        .groupBy("customer_id", "category")
        .agg(count("*").alias("line_count"))
    )
    return densify_counts(
        line_counts, shop.customer_ids(), products.select("category").distinct()
    )


def sales_channel_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count buyers by sales channel: either, both, web only, seller only and exactly one."""
    orders = ShopTables(spark, source_dir).order_rows(all_not_null("customer_id"))
    web_orders = orders.filter(isnull("emp_id"))
    seller_orders = orders.filter(all_not_null("emp_id"))
    overlap_counts = count_set_overlap(
        web_orders.select("customer_id"), seller_orders.select("customer_id")
    )
    return overlap_counts.toDF(
        "buyers", "both_channels", "web_only", "seller_only", "one_channel"
    )
