"""Order-level reports: discount-eligible orders and top orders by amount."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, dense_rank, desc, when

from tillhouse.frames import format_output
from tillhouse.functions.dates import is_in_year
from tillhouse.plans.shop import CONFIRMED_STATUSES, ShopTables, all_not_null

# Raw rows to fetch per top-N result, to allow for duplicates.
ROWS_PER_PLACE = 10


def discount_eligible_orders(
    spark: SparkSession,
    source_dir: str,
    year: int = 2024,
    min_amount: int = 500,
    max_amount: int = 5000,
) -> DataFrame:
    """Return the year's delivered or confirmed orders whose amount qualifies for the discount campaign."""
    eligible_orders = ShopTables(spark, source_dir).orders(
        is_in_year("order_date", year),
        col("total_amount").between(min_amount, max_amount),
        col("status").isin(*CONFIRMED_STATUSES),
    )
    return format_output(
        eligible_orders,
        "order_id",
        "customer_id",
        "total_amount",
        "status",
        "order_date",
    )


def largest_orders(spark: SparkSession, source_dir: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` orders with their dense rank by amount, breaking ties at the cutoff by lowest ID."""
    shop = ShopTables(spark, source_dir)
    amount = col("total_amount")
    # If the top raw rows contain enough distinct orders, use their minimum amount as a threshold to
    # keep smaller orders out of the deduplication shuffle. Otherwise, fall back to all orders.
    top_rows = (
        shop.order_rows(all_not_null("total_amount"))
        .orderBy(amount.desc())
        .limit(count * ROWS_PER_PLACE)
    )
    threshold = top_rows.agg(
        when(count_distinct("order_id") >= count, F.min(amount))
    ).scalar()
    top_orders = (
        shop.orders(amount >= coalesce(threshold, amount))
        .orderBy(amount.desc(), "order_id")
        .limit(count)
    )
    ranked_orders = top_orders.withColumn(
        "global_rank", dense_rank().over(Window.orderBy(desc("total_amount")))
    )
    return format_output(
        ranked_orders, "order_id", "customer_id", "total_amount", "global_rank"
    )
