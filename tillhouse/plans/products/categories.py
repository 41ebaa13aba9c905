"""Sales by product category. Order lines for products missing from the catalogue are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lower,
    sort_array,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions.numbers import percent, safe_divide
from tillhouse.load import Load
from tillhouse.operators import ordered
from tillhouse.operators.dedup import get_top_records_with_ties
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.shop import ShopTables, all_not_null, with_category
from tillhouse.storage import materialize
from tillhouse.warehouse import Warehouse


def summarise_categories(
    items: DataFrame, products: DataFrame, raw_items: DataFrame | None = None
) -> DataFrame:
    """Return each category's sales totals, revenue share and revenue rank.

    Amounts are pre-aggregated by product, so only the IDs for the order count are shuffled at line level.
    Duplicates don't affect that count: pass ``raw_items``, the source of ``items``, to skip deduplication for it.
    """
    sales = items.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("line_total").alias("revenue")
    )
    ids = (items if raw_items is None else raw_items).select("order_id", "product_id")
    order_counts = (
        with_category(ids, products)
        .groupBy("category")
        .agg(count_distinct("order_id").alias("order_count"))
    )
    categories = materialize(
        with_category(sales, products)
        .unionByName(order_counts, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").cast(sales.schema["revenue"].dataType).alias("revenue"),
        )
    )
    shares = categories.withColumn(
        "share_pct", percent("revenue", categories.agg(F.sum("revenue")).scalar())
    )
    return ordered.with_descending_ranks(
        shares, {"revenue_rank": ordered.rank()}, score="revenue", row_id=["category"]
    )


def category_revenue(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank categories by revenue across all order lines and compute each category's share."""
    shop = ShopTables(spark, source_dir)
    categories = summarise_categories(
        shop.order_items(), shop.products(), shop.raw("raw_order_items")
    )
    return format_output(Load(spark, warehouse).gold("category_revenue", categories))


def top_product_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the highest-revenue product in each category, including ties."""
    shop = ShopTables(spark, source_dir)
    revenue_by_product = (
        shop.order_items()
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("total_revenue"))
    )
    candidates = revenue_by_product.filter(all_not_null("total_revenue")).join(
        shop.products(), "product_id"
    )
    top_products = get_top_records_with_ties(candidates, ["category"], "total_revenue")
    return format_output(
        top_products, "product_id", "category", "product_name", "total_revenue"
    )


def flagged_categories(
    spark: SparkSession, source_dir: str, min_sales: int = 3, max_cancelled: int = 1
) -> DataFrame:
    """Return categories with few sales, too many cancellations or an average sale below the overall average.

    Each order line counts as one sale.
    """
    shop = ShopTables(spark, source_dir)
    measures = {
        "total_orders": count("*"),
        "cancelled_orders": count_if("is_cancelled"),
        "revenue": F.sum("line_total"),
        "priced": count("line_total"),
    }
    categories = materialize(
        shop.sold_lines()
        .groupBy("product_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(shop.products(), "product_id")
        .groupBy("category")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("avg_amount", safe_divide("revenue", "priced", 2))
    )
    overall_mean = categories.agg(
        safe_divide(F.sum("revenue"), F.sum("priced"), 2)
    ).scalar()
    flag_conditions = {
        "few orders": col("total_orders") < min_sales,
        "high cancels": col("cancelled_orders") > max_cancelled,
        "low avg": col("avg_amount") < overall_mean,
    }
    flag = concat_ws(
        ", ", *[when(condition, label) for label, condition in flag_conditions.items()]
    )
    return format_output(
        categories.withColumn("flag", flag)
        .filter(col("flag") != "")
        .drop("revenue", "priced")
    )


def daily_product_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct lowercased product names sold per day and category as a sorted, comma-separated string."""
    shop = ShopTables(spark, source_dir)
    names = shop.products().select(
        "product_id", "category", lower("product_name").alias("name")
    )
    order_lines = join_dimension(
        shop.raw("raw_order_items"), shop.orders(all_not_null("order_date")), "order_id"
    )
    # Deduplicate names across partitions first, so collect_list never buffers more names than the output contains.
    daily_products = (
        order_lines.select("order_date", "product_id")
        .distinct()
        .join(names.filter(col("name") != ""), "product_id")
        .select(col("order_date").alias("order_day"), "category", "name")
        .distinct()
    )
    return daily_products.groupBy("order_day", "category").agg(
        count("*").alias("num_products"),
        array_join(sort_array(collect_list("name")), ",").alias("product_names"),
    )
