"""Revenue metrics by product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    lower,
    year,
)

from tillhouse.frames import format_output
from tillhouse.functions.dates import month_start, format_year_month
from tillhouse.functions.numbers import null_to_zero, safe_divide
from tillhouse.load import Load
from tillhouse.operators import ordered
from tillhouse.operators.dedup import get_first_records
from tillhouse.operators.intervals import join_effective_value
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.shop import ShopTables, all_not_null, is_not_cancelled
from tillhouse.storage import materialize
from tillhouse.warehouse import Warehouse


def aggregate_product_sales(order_lines: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate sales by product and ``group_cols``, order-level attributes over which all measures are additive."""
    return order_lines.groupBy("product_id", *group_cols).agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        count_distinct("order_id").alias("order_count"),
        count("line_total").alias("priced_lines"),
    )


def aggregate_monthly_product_sales(order_lines: DataFrame) -> DataFrame:
    return aggregate_product_sales(
        order_lines, month_start("order_date").alias("order_month")
    )


def summarise_products(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("product_id").agg(
        F.sum("revenue")
        .cast(tallies.schema["revenue"].dataType)
        .alias("total_revenue"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("order_count").alias("order_count"),
        safe_divide(F.sum("revenue"), F.sum("priced_lines"), 2).alias("avg_line_total"),
    )


def summarise_product_months(tallies: DataFrame) -> DataFrame:
    """Return revenue per product and month, with the product's running total and dense rank within the month.

    The monthly aggregates in ``tallies`` are read several times, so materialize them first.
    """
    monthly_sales = tallies.select(
        "product_id",
        "order_month",
        col("revenue").alias("monthly_revenue"),
        "units_sold",
    )
    cumulative_window = Window.partitionBy("product_id").orderBy(
        asc_nulls_first("order_month")
    )
    ranked = ordered.with_descending_ranks(
        monthly_sales.withColumn(
            "cumulative_revenue", F.sum("monthly_revenue").over(cumulative_window)
        ),
        {"rank_in_month": ordered.dense_rank()},
        by=["order_month"],
        score="monthly_revenue",
        row_id=["product_id", "order_month"],
    )
    return ranked.withColumn("order_month", format_year_month("order_month"))


def product_revenue(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return revenue, units and order count per product for uncancelled orders, including uncatalogued products."""
    products = summarise_products(
        aggregate_product_sales(
            ShopTables(spark, source_dir).sold_lines(is_not_cancelled())
        )
    )
    return format_output(Load(spark, warehouse).gold("product_revenue", products))


def product_revenue_monthly(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each product's monthly and cumulative revenue from uncancelled orders, and its rank in the month."""
    monthly_sales = aggregate_monthly_product_sales(
        ShopTables(spark, source_dir).sold_lines(is_not_cancelled())
    )
    summary = summarise_product_months(
        materialize(monthly_sales.drop("order_count", "priced_lines"))
    )
    return format_output(
        Load(spark, warehouse).gold("product_revenue_monthly", summary)
    )


def monthly_name_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line counts and units by month and lowercased product name, combining IDs that share a name."""
    shop = ShopTables(spark, source_dir)
    names = shop.products().select(
        "product_id", lower("product_name").alias("product_name")
    )
    return (
        join_dimension(
            shop.sold_lines(is_not_cancelled(), all_not_null("order_date")),
            names,
            "product_id",
        )
        .groupBy("product_name", month_start("order_date").alias("order_month"))
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units_sold"))
        .withColumn("order_month", format_year_month("order_month"))
    )


def first_year_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's units and price range for the first calendar year in which it was ordered."""
    yearly_sales = (
        ShopTables(spark, source_dir)
        .sold_lines(all_not_null("order_date"))
        .filter(all_not_null("product_id"))
        .groupBy("product_id", year("order_date").alias("first_year"))
        .agg(
            F.min("order_date").alias("first_sale_date"),
            F.sum("quantity").alias("units"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
    )
    first_year = get_first_records(yearly_sales, ["product_id"], ["first_year"])
    return format_output(
        first_year,
        "product_id",
        "first_sale_date",
        "first_year",
        "units",
        "min_price",
        "max_price",
    )


def weighted_average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's average list price, weighted by the units sold while each price was in effect.

    If price periods overlap, the latest-starting one applies. Without priced sales, units and average price are 0.
    """
    shop = ShopTables(spark, source_dir)
    price_periods = shop.raw("price_periods")
    daily_units = (
        shop.sold_lines(all_not_null("order_date"))
        .filter(col("quantity") > 0)
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    priced_sales = join_effective_value(
        daily_units,
        price_periods.filter(all_not_null("price")),
        calendar=shop.raw("raw_orders"),
        key="product_id",
        day="order_date",
        start="start_date",
        end="end_date",
        value="price",
    )
    totals = priced_sales.groupBy("product_id").agg(
        F.sum("units").alias("units"),
        F.sum(col("units") * col("price")).alias("list_value"),
    )
    average_prices = (
        price_periods.select("product_id")
        .distinct()
        .join(totals, "product_id", "left")
        .select(
            "product_id",
            null_to_zero("units").alias("units"),
            null_to_zero(safe_divide("list_value", "units", 2)).alias("average_price"),
        )
    )
    return format_output(average_prices)
