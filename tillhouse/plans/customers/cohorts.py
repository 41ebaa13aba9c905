"""Customer cohort analysis: acquisition, first purchase and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    collect_set,
    count,
    date_format,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from tillhouse.frames import format_output
from tillhouse.functions.dates import (
    calendar_months_between,
    completed_months_between,
    is_in_year,
    month_start,
    format_year_month,
)
from tillhouse.functions.numbers import percent
from tillhouse.operators.sets import diff_snapshots
from tillhouse.plans.shop import ShopTables, all_not_null, is_not_cancelled
from tillhouse.views import View

# A theta sketch keeps the 2**14 smallest ID hashes regardless of input order; its standard error is below 1%.
HLL_PRECISION_BITS = 14

ACQUISITION_COHORT = View(
    "gold.v_acquisition_cohort",
    ["silver.customers"],
    """
    SELECT date_format(month, 'yyyy-MM') AS signup_month, signups AS new_customers,
           sum(signups) OVER (ORDER BY month) AS cumulative_customers
    FROM (SELECT trunc(signup_date, 'month') AS month, count(*) AS signups FROM {customers} GROUP BY ALL)
    WHERE month IS NOT NULL
    """,
)


def customer_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new customers per signup month, with a running total."""
    return ACQUISITION_COHORT.register(
        spark, customers=ShopTables(spark, source_dir).customers()
    )


def first_order_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the completed months between each customer's signup and first non-cancelled order.

    ``months_to_first_order`` is the remainder of ``elapsed_months`` after removing whole years. Both
    can be negative if the order predates the signup.
    """
    shop = ShopTables(spark, source_dir)
    first_orders = (
        shop.order_rows(is_not_cancelled())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"))
    )
    elapsed_months = completed_months_between("signup_date", "first_order")
    return (
        shop.customers()
        .join(first_orders, "customer_id", "left")
        .select(
            "customer_id",
            format_year_month("signup_date").alias("signup_month"),
            format_year_month("first_order").alias("first_order_month"),
            elapsed_months.alias("elapsed_months"),
            (elapsed_months % 12).alias("months_to_first_order"),
        )
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly retention rate of each cohort, defined by month of first purchase."""
    orders = ShopTables(spark, source_dir).order_rows(
        is_not_cancelled(), all_not_null("customer_id", "order_date")
    )
    # Each customer's collected set and each cohort's window partition hold at most one entry per month.
    cohort_activity = (
        orders.groupBy("customer_id")
        .agg(collect_set(month_start("order_date")).alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    retention = cohort_activity.select(
        format_year_month("cohort").alias("cohort_month"),
        calendar_months_between("cohort", "month").alias("month_offset"),
        "active_customers",
        "cohort_size",
        percent("active_customers", "cohort_size").alias("retention_pct"),
    )
    return format_output(retention)


def buyer_snapshot_diff(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Compare buyers in ``year`` with the previous year, labelling each as new, deleted or retained."""
    shop = ShopTables(spark, source_dir)

    def get_buyers(order_year: int) -> DataFrame:
        return shop.order_rows(
            all_not_null("customer_id"), is_in_year("order_date", order_year)
        ).select("customer_id")

    return diff_snapshots(get_buyers(year - 1), get_buyers(year))


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall by merging monthly theta sketches."""
    orders = ShopTables(spark, source_dir).order_rows(
        is_not_cancelled(), all_not_null("customer_id", "order_date")
    )
    # Hash the IDs first because the sketch ignores empty strings.
    monthly_sketches = orders.groupBy(month_start("order_date").alias("month")).agg(
        theta_sketch_agg(xxhash64("customer_id"), HLL_PRECISION_BITS).alias("buyers")
    )
    periods = array(
        format_year_month("month"), date_format("month", "yyyy"), lit("ALL")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            theta_sketch_estimate(theta_union_agg("buyers", HLL_PRECISION_BITS)).alias(
                "approx_buyers"
            )
        )
    )
