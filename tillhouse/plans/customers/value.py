"""Customer value metrics: revenue ranking, lifetime value, order counts and running spend."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    months_between,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions import is_true
from tillhouse.functions.dates import days_before, is_in_year
from tillhouse.functions.numbers import safe_divide
from tillhouse.load import Load
from tillhouse.operators import ordered
from tillhouse.operators.dedup import deduplicate
from tillhouse.plans.shop import AS_OF, ShopTables, all_not_null, is_not_cancelled
from tillhouse.storage import materialize
from tillhouse.warehouse import Warehouse

# Maximum days since the first order for a new buyer, and minimum order count for a frequent buyer.
NEW_BUYER_DAYS = 90
FREQUENT_ORDERS = 3


def rank_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank known customers that have orders by revenue; ties share a rank."""
    totals = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("total_revenue"), count("*").alias("order_count")
    )
    enriched = materialize(
        customers.select("customer_id", "full_name", "state").join(
            totals, "customer_id"
        )
    )
    return ordered.with_descending_ranks(
        enriched,
        {"revenue_rank": ordered.rank()},
        score="total_revenue",
        row_id=["customer_id"],
    )


def top_customers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank known customers by revenue from non-cancelled orders."""
    shop = ShopTables(spark, source_dir)
    ranking = rank_customers(shop.orders(is_not_cancelled()), shop.customers())
    return format_output(Load(spark, warehouse).gold("top_customers", ranking))


def customer_lifetime(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each buyer's first and last order dates, lifetime value and tenure from orders of any status."""
    first_order_date = F.min("order_date")
    last_order_date = F.max("order_date")
    orders = ShopTables(spark, source_dir).orders(all_not_null("customer_id"))
    lifetime_metrics = orders.groupBy("customer_id").agg(
        first_order_date.alias("first_order_date"),
        last_order_date.alias("last_order_date"),
        count("*").alias("total_orders"),
        F.sum("total_amount").alias("lifetime_value"),
        datediff(last_order_date, first_order_date).alias("tenure_days"),
        months_between(last_order_date, first_order_date).alias("tenure_months"),
        days_before(as_of, first_order_date).alias("days_since_first"),
        is_true(days_before(as_of, first_order_date) <= NEW_BUYER_DAYS).alias("is_new"),
    )
    return format_output(lifetime_metrics)


def customer_order_counts(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Summarise orders, revenue and cancellations per customer, with zeros for customers without orders."""
    shop = ShopTables(spark, source_dir)
    date_in_year = when(is_in_year("order_date", year), col("order_date"))
    totals = (
        shop.orders(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            count_if("is_cancelled").alias("cancelled_orders"),
            safe_divide(count_if("is_cancelled"), count("*"), 2).alias("cancel_rate"),
            count(date_in_year).alias(f"orders_in_{year}"),
            F.max(date_in_year).alias(f"last_order_in_{year}"),
        )
    )
    counts = format_output(
        shop.customer_ids().join(totals, "customer_id", "left")
    ).fillna(0)
    return counts.withColumn("is_frequent", col("total_orders") >= FREQUENT_ORDERS)


def customer_running_spend(
    spark: SparkSession, source_dir: str, limit: int = 10_000
) -> DataFrame:
    """Compute the running total, maximum and average of each customer's order amounts.

    Flags the first order that takes the running total above ``limit``.
    """
    running_total = col("running_total")
    order_no = col("order_no")
    window_columns = {
        "order_no": ordered.position(),
        "running_total": ordered.total("total_amount"),
        "running_max": ordered.maximum("total_amount"),
    }

    def compute_running_metrics(orders: DataFrame, all_small: bool) -> DataFrame:
        deduplicated = deduplicate(orders, "customer_id", "order_date", "order_id")
        running_metrics = ordered.with_window_columns(
            deduplicated if all_small else materialize(deduplicated),
            window_columns,
            by=["customer_id"],
            order=["order_date", "order_id"],
            all_small=all_small,
        )
        first_above_limit = F.min(when(running_total > limit, order_no))
        if all_small:
            return running_metrics.withColumn(
                "first_above", first_above_limit.over(Window.partitionBy("customer_id"))
            )
        running_metrics = materialize(running_metrics)
        # Safe to broadcast: the number of large groups is at most the number of shuffle partitions.
        limit_crossings = broadcast(
            running_metrics.groupBy("customer_id").agg(
                first_above_limit.alias("first_above")
            )
        )
        return running_metrics.join(limit_crossings, "customer_id")

    required_columns = ("customer_id", "order_date", "total_amount")
    orders = (
        ShopTables(spark, source_dir)
        .order_rows(all_not_null(*required_columns))
        .select("order_id", *required_columns)
    )
    running_spend = ordered.apply_by_group_size(
        orders, ["customer_id"], compute_running_metrics
    ).select(
        "order_id",
        "customer_id",
        *window_columns,
        (running_total.cast("double") / order_no).alias("running_avg"),
        order_no.eqNullSafe(col("first_above")).alias("crossed_limit"),
    )
    return format_output(running_spend)
