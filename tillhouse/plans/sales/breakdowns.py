"""Multidimensional revenue breakdowns: rollups, cubes, grouping sets, a pivot and amount tiers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    month,
    row_number,
    when,
    year,
)

from tillhouse.frames import format_output
from tillhouse.functions.dates import MONTHS
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.subtotals import compute_subtotals
from tillhouse.plans.shop import (
    CONFIRMED_STATUSES,
    ShopTables,
    all_not_null,
    is_not_cancelled,
    with_category,
)


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and line counts by customer state and category, with state subtotals and a grand total."""
    shop = ShopTables(spark, source_dir)
    orders_with_state = join_dimension(
        shop.order_rows(),
        shop.customers().select("customer_id", "state"),
        "customer_id",
        "left",
    )
    # The customer join co-locates duplicate orders, so deduplicating here needs no extra shuffle.
    orders_with_state = deduplicate(orders_with_state, "customer_id", "order_id")
    base_totals = (
        shop.category_lines(orders_with_state)
        .groupBy("state", "category")
        .agg(F.sum("line_total").alias("revenue"), count("*").alias("lines"))
    )
    levels = {
        "detail": ["state", "category"],
        "state subtotal": ["state"],
        "grand total": [],
    }
    return format_output(
        compute_subtotals(
            base_totals,
            levels,
            F.sum("revenue").alias("total_revenue"),
            F.sum("lines").alias("line_count"),
        )
    )


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and distinct order counts by shipping city and category, with all subtotals and a grand total."""
    shop = ShopTables(spark, source_dir)
    # An order has one city but can span several categories. When rolling up across categories, count it
    # only in its first category, so no grouping level needs its own distinct count.
    is_first_category = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    base_totals = (
        shop.category_lines(shop.orders())
        .groupBy("order_id", col("shipping_city").alias("city"), "category")
        .agg(F.sum("line_total").alias("amount"))
        .withColumn("is_first", is_first_category)
        .groupBy("city", "category")
        .agg(
            F.sum("amount").alias("revenue"),
            count("*").alias("orders"),
            count_if("is_first").alias("firsts"),
        )
    )
    levels = {
        "city+category": ["city", "category"],
        "city only": ["city"],
        "category only": ["category"],
        "grand total": [],
    }
    order_count = when(grouping("category") == 1, F.sum("firsts")).otherwise(
        F.sum("orders")
    )
    return format_output(
        compute_subtotals(
            base_totals,
            levels,
            F.sum("revenue").alias("total_revenue"),
            order_count.alias("order_count"),
        )
    )


def order_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts and revenue by status and payment method, with subtotals for each dimension."""
    base_totals = (
        ShopTables(spark, source_dir)
        .orders()
        .groupBy("status", "payment_method")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    levels = {
        "status+payment": ["status", "payment_method"],
        "status only": ["status"],
        "payment only": ["payment_method"],
    }
    return format_output(
        compute_subtotals(
            base_totals,
            levels,
            F.sum("orders").alias("order_count"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def category_month_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot revenue from uncancelled orders into one row per category and year, with one column per month."""
    shop = ShopTables(spark, source_dir)
    order_lines = with_category(
        shop.sold_lines(is_not_cancelled(), all_not_null("order_date")), shop.products()
    )
    month_columns = {
        number: f"{name.lower()}_revenue" for number, name in enumerate(MONTHS, 1)
    }
    pivoted = (
        order_lines.withColumn("month", month("order_date"))
        .groupBy("category", year("order_date").alias("order_year"))
        .pivot("month", list(month_columns))
        .sum("line_total")
    )
    return format_output(
        pivoted.toDF("category", "order_year", *month_columns.values())
    )


def category_amount_tiers(
    spark: SparkSession, source_dir: str, tier_width: int = 1000
) -> DataFrame:
    """Group confirmed sales above ``tier_width`` by category and amount tier. A sale is an order's category total."""
    shop = ShopTables(spark, source_dir)
    amount = col("amount")
    tiers = (
        shop.category_lines(shop.orders(col("status").isin(*CONFIRMED_STATUSES)))
        .groupBy("order_id", "category")
        .agg(F.sum("line_total").alias("amount"))
        .filter(amount > tier_width)
        .groupBy(
            "category",
            (amount - amount % tier_width).cast("bigint").alias("revenue_tier"),
        )
        .agg(count("*").alias("order_count"), F.sum(amount).alias("revenue"))
    )
    return format_output(tiers)
